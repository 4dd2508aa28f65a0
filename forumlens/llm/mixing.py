"""Mixing sources to target weights, with no source repeated beyond a limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.words import WORD_PATTERN, word_count

#: Lots into which a hash deals the documents of a source.
DRAWS = 4096


def source_targets(sizes: DataFrame, weight: Column, total: Column, max_epochs: float) -> DataFrame:
    """What each source gives to a mix of ``total`` words: ``source, source_size, target``.

    ``sizes`` has one row per source (``source, source_size``).  Shares follow
    ``weight``; a source that would give more than ``max_epochs`` times its
    size stops there, and the others take over its excess by weight until no
    source is above its limit.  In the order in which sources reach their limit
    as the water rises, the level that fills the rest is highest just after the
    last source that is full, so one pass over the sources finds it.  If all
    sources are full, the mix is smaller than ``total``.
    """
    full = F.col("source_size") * F.lit(max_epochs)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    return (sizes.withColumns({"weight": weight.cast("double"), "total": total.cast("double"), "limit": full.cast("double")})
            .withColumn("level", left / F.sum("weight").over(later))
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17) -> DataFrame:
    """How often each document of ``docs`` (doc_id, text, source) enters the mix.

    Sources in code-point order, null last, take ``weights`` in turn and
    together give ``share`` times all words.  A source's target over its size
    is its number of epochs.  The whole part repeats every document; for the
    fraction, documents are drawn in the order of a seeded hash until the
    target is reached.  The hash deals a source into :data:`DRAWS` lots, whose
    sizes are summed before any lot is chosen, so a source of any size is
    drawn without sorting its documents.  Only the last lot drawn is shared
    out in parts: each of its documents gives the same fraction of its words,
    so even a source of one long document meets its target.

    Returns the columns of ``docs`` (less any named like the new ones) and
    ``size``, ``source_size``, ``target``, ``repeats`` (whole copies),
    ``extra_words`` (of one more, partial copy) and ``taken`` (words in all).
    A null text is empty; an empty source has target 0.  Repeated rows are
    documents of their own and are drawn alike.
    """
    own = ["size", "source_size", "target", "repeats", "extra_words", "taken"]
    hashed = F.xxhash64("doc_id", "size", F.lit(seed))
    sized = docs.drop(*own).withColumn("size", word_count(F.col("text"))) \
        .withColumn("_lot", F.pmod(hashed, F.lit(DRAWS)).cast("int"))
    lots = sized.groupBy("source", "_lot").agg(F.sum("size").alias("lot_size"))
    sizes = lots.groupBy("source").agg(F.sum("lot_size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = source_targets(sizes, weight, total, max_epochs).withColumn("repeats", epochs)
    drawn = _drawn_lots(lots, targets)
    chance = F.pmod(F.shiftright(hashed, 20), F.lit(1 << 30)) / F.lit(float(1 << 30))
    extra = F.least(F.floor(F.col("_part") * F.col("size") + chance), F.col("size"))
    same_lot = F.col("source").eqNullSafe(F.col("_of_source")) & (F.col("_lot") == F.col("_of_lot"))
    return (sized.join(drawn, same_lot).withColumn("extra_words", extra)
            .withColumn("taken", F.col("repeats") * F.col("size") + F.col("extra_words"))
            .select(*[c for c in docs.columns if c not in own], *own))


def _drawn_lots(lots: DataFrame, targets: DataFrame) -> DataFrame:
    """The part, from 0 to 1, that the partial copy takes of each lot, with the figures of its source.

    Documents look up their lot, not their source, so a source that holds most
    of the corpus is spread over :data:`DRAWS` keys.
    """
    before = Window.partitionBy("source").orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)
    sums = lots.withColumn("before", F.coalesce(F.sum("lot_size").over(before), F.lit(0))) \
        .withColumnsRenamed({"source": "_of_source", "_lot": "_of_lot"})
    rest = F.col("target") - F.col("repeats") * F.col("source_size")
    part = F.coalesce((rest - F.col("before")) / F.nullif("lot_size", F.lit(0)), F.lit(0.0))
    return (sums.join(targets, F.col("_of_source").eqNullSafe(F.col("source")))
            .select("_of_source", "_of_lot", "source_size", "target", "repeats",
                    F.least(F.greatest(part, F.lit(0.0)), F.lit(1.0)).alias("_part")))


def mixed_texts(mix: DataFrame) -> DataFrame:
    """The mix of :func:`mix_sources` written out: one row per copy, ``copy`` counted from 1.

    A partial copy holds the first ``extra_words`` words of the text joined by
    one space.
    """
    words = F.slice(F.regexp_extract_all("text", F.lit(f"({WORD_PATTERN})")), 1, F.col("extra_words").cast("int"))
    part = F.when(F.col("extra_words") >= F.col("size"), F.col("text")).otherwise(F.array_join(words, " "))
    copies = F.sequence(F.lit(1), (F.col("repeats") + (F.col("extra_words") > 0).cast("int")).cast("int"))
    return (mix.where("taken > 0").withColumn("copy", F.explode(copies))
            .withColumn("text", F.when(F.col("copy") > F.col("repeats"), part).otherwise(F.col("text"))))

"""Groups of documents whose sets of word shingles are nearly the same.

Every distinct set is signed by the least of its shingles under many hash
orders.  Sets are posted under pairs of coordinates of their signature.  Two
similar sets agree in most coordinates, so posting a prefix of them is enough
to bring the two together.  Where postings meet, agreeing coordinates are
counted; pairs that are connected already are skipped, which keeps a group of
a thousand copies from producing a million pairs.  What agrees often enough is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.words import mix, slices, sorted_distinct, span_hashes, window_starts, words_of
from forumlens.operators.components import components
from forumlens.operators.hotkeys import join_splitting_hot_keys
from forumlens.session import shared_dir

#: Coordinates of a signature.
COORDINATES = 64
#: Coordinates in which two sets must agree to be compared in full.  Sets of similarity 0.8 agree in 51 on average
#: and in fewer than 36 once in some 100,000 pairs.
AGREEING = 36
#: Sets, and shingles in them, that one task compares with each other; larger groups are tiled.
TILE_SETS, TILE_SHINGLES = 2_000, 1_500_000
_PLACE = np.uint64(20)


def shingle_sets(texts: pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (44 bits) of each text, text by text, and where each text's begin.

    Words are compared with A-Z in lower case.  A text of fewer words than
    ``length`` has one shingle, all of it; one without words has none.
    """
    words = words_of(texts, lower=True)
    counts = np.diff(words.offsets)
    short = np.flatnonzero((counts > 0) & (counts < length))
    starts = np.concatenate([window_starts(words.offsets, length), words.offsets[short]])
    ends = np.concatenate([starts[:len(starts) - len(short)] + length, words.offsets[short + 1]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    owner = np.searchsorted(words.offsets, starts, side="right").astype(np.uint64) - np.uint64(1)
    both = sorted_distinct(owner << np.uint64(44) | span_hashes(words.hashes, starts, ends) >> _PLACE)
    offsets = np.searchsorted(both, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(44))
    return both & np.uint64((1 << 44) - 1), offsets


def _set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each set, whatever its order."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _signer(length: int) -> Callable:
    factors = [np.uint64((mix(np.array([k + 1], np.uint64))[0] | np.uint64(1))) for k in range(COORDINATES)]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, offsets = shingle_sets(part["text"], length)
                filled = np.flatnonzero(np.diff(offsets))
                signature = np.zeros((part.num_rows, COORDINATES), np.int32)
                spread = mix(shingles)
                for k, factor in enumerate(factors if len(filled) else []):
                    least = np.minimum.reduceat(spread * factor, offsets[filled])
                    signature[filled, k] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
                edges = np.arange(part.num_rows + 1, dtype=np.int32) * COORDINATES
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].combine_chunks(), pa.array(np.diff(offsets)), pa.array(_set_ids(shingles, offsets)),
                     pa.ListArray.from_arrays(edges, signature.ravel())], ["doc_id", "n_shingles", "set_id", "signature"])

    return sign


def _postings(signature: Column) -> Column:
    """What a set is posted under: pairs of coordinates, each hashed with its place.

    Sets that agree in ``AGREEING`` coordinates differ in too few to spoil every
    pair, so they always meet.  Sets with little in common seldom share a pair.
    """
    return F.array(*[F.xxhash64(F.lit(k), signature[2 * k], signature[2 * k + 1]) for k in range(COORDINATES - AGREEING + 1)])


def _connect(n: int, first: int, agreeing: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs that connect all of ``n`` items as ``agreeing(i)`` (a mask over the items) does.

    The item most like the others comes first.  Then only items outside the
    largest group so far are compared, each with all others.
    """
    label = np.arange(n)
    todo = [first]
    while todo:
        item = todo.pop()
        for other in _one_each(label, agreeing(item)):
            if label[other] != label[item]:
                yield item, other
                label[label == label[other]] = label[item]
        if item == first:
            todo = np.flatnonzero(label != label[first]).tolist()


def _one_each(label: np.ndarray, mask: np.ndarray) -> list[int]:
    """One item of each group that the mask touches."""
    items = np.flatnonzero(mask)
    return items[np.unique(label[items], return_index=True)[1]].tolist()


def _pairs(ids: np.ndarray, found: Iterator[tuple[int, int]]) -> pa.Table:
    pairs = [(ids[a], ids[b]) for a, b in found]
    return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()), "b": pa.array([p[1] for p in pairs], pa.int64())})


def _candidates(table: pa.Table) -> pa.Table:
    """Connect sets whose signatures agree often enough."""
    signature = table["signature"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    ordered = np.sort(signature, axis=0)
    usual = ordered[len(ordered) // 2]
    first = int((signature == usual).sum(1).argmax())
    signature = signature.astype(np.uint8)  # enough to tell sets apart here; the full sets decide
    return _pairs(table["doc_id"].to_numpy(), _connect(len(signature), first, lambda i: (signature == signature[i]).sum(1) >= AGREEING))


def _confirmer(length: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def confirm(table: pa.Table) -> pa.Table:
        """Connect texts by the similarity of their full sets."""
        shingles, offsets = shingle_sets(table["text"], length)
        right = _set_ids(shingles, offsets) == table["set_id"].to_numpy()
        if not right.all():  # rows that repeat an id with another text
            shingles, table = shingles[np.repeat(right, np.diff(offsets))], table.filter(pa.array(right))
            offsets = np.concatenate([[0], np.cumsum(np.diff(offsets)[right])])
        if table.num_rows < 2:
            return _pairs(offsets, iter(()))
        values, places = np.unique(shingles, return_inverse=True)
        sizes = np.diff(offsets)
        marked = np.zeros(len(values), np.int64)
        common = np.bincount(places)

        def alike(k: int) -> np.ndarray:
            own = places[offsets[k]:offsets[k + 1]]
            marked[own] = 1
            shared = np.add.reduceat(marked[places], offsets[:-1])
            marked[own] = 0
            return 100 * shared >= percent * (sizes + sizes[k] - shared)

        typical = np.add.reduceat(common[places], offsets[:-1]) / sizes
        return _pairs(table["doc_id"].to_numpy(), _connect(len(sizes), int(typical.argmax()), alike))

    return confirm


def _tiled(groups: DataFrame, key: str) -> DataFrame:
    """Groups too large for a task, cut into tiles; every two tiles of a group meet under one ``tile``.

    ``groups`` has narrow rows (key, doc_id, n_shingles).  Members of a very
    large group get their tile where they are read, not in one task.
    """
    groups = groups.checkpoint()
    tiles = F.greatest(F.ceil(F.col("sets") / TILE_SETS), F.ceil(F.col("shingles") / TILE_SHINGLES)).cast("int")
    sizes = (groups.groupBy(key).agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles")).where("sets > 1")
             .select(F.col(key).alias("group"), tiles.alias("tiles")))
    own = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
    return (join_splitting_hot_keys(groups, sizes, key, "group")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("tile", F.struct(F.least(own, F.col("other")).alias("i"), F.greatest(own, F.col("other")).alias("j")))
            .drop("group", "tiles", "other", "n_shingles"))


def group_near_duplicates(docs: DataFrame, length: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of ``docs`` (doc_id, text) connected by a Jaccard similarity of at least ``similarity``.

    Shingles are ``length`` words long.  Returns ``doc_id, n_shingles,
    component_id`` (the smallest id of the group) and ``kept`` (true for that
    document), one row per row of ``docs``.  A text without words has no
    shingles and is a group of its own; so is a row without an id, whose
    ``component_id`` is null and which is kept.  Rows that repeat an id share
    its group.
    """
    percent = round(100 * similarity)
    shared_dir(docs.sparkSession)
    signed = docs.select("doc_id", "text").mapInArrow(
        _signer(length), "doc_id long, n_shingles long, set_id long, signature array<int>").checkpoint()
    sets = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")))
    posts = sets.select("doc_id", "n_shingles", F.explode(_postings(F.col("signature"))).alias("posting"))
    leads = posts.groupBy("posting").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = posts.join(leads, "posting").select("lead", "doc_id", "n_shingles").distinct()
    met = _tiled(members, "lead").join(sets.select("doc_id", "signature"), "doc_id").repartition("lead", "tile")
    candidates = components(met.groupBy("lead", "tile").applyInArrow(_candidates, "a long, b long"))
    groups = candidates.withColumnRenamed("node", "doc_id").join(sets.select("doc_id", "n_shingles", "set_id"), "doc_id")
    texts = _tiled(groups, "component").join(docs.select("doc_id", "text"), "doc_id").repartition("component", "tile")
    links = texts.groupBy("component", "tile").applyInArrow(_confirmer(length, percent), "a long, b long")
    return _with_components(signed.drop("signature"), sets.select("set_id", F.col("doc_id").alias("first_id")), components(links))


def _with_components(signed: DataFrame, sets: DataFrame, linked: DataFrame) -> DataFrame:
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return (signed.join(sets, "set_id", "left").join(linked.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))

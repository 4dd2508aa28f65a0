"""A toxicity score from character n-grams.

Spark counts in how many toxic and other texts each n-gram occurs.  The log
ratio of the two rates, as naive Bayes has it, scales the n-gram's feature, and
a logistic regression over the most telling n-grams weighs them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.blocks import contains
from forumlens.llm.words import mix, slices

#: Lengths of the n-grams, in characters; spaces count, so word edges are seen.
LENGTHS = (4, 5)
#: Labelled texts that a model learns from at most; drawn by hash if there are more.
TRAINING_TEXTS = 20_000
#: N-grams in a model.
FEATURES = 5_000
#: An n-gram occurs in so many training texts at least.
MIN_TEXTS = 3
#: Likelihood ratio statistic that an n-gram needs, so that chance differences don't add up over long texts.
MIN_EVIDENCE = 10.0
_PLACE = np.uint64((1 << 20) - 1)


class Model(NamedTuple):
    """N-gram hashes in order, the weight of each, and the score of a text without any."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of 44 bits for every n-gram of the lower-cased texts, and the text it is from."""
    lower = [(t or "").lower() for t in texts.to_pylist()]
    chars = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.array([len(t) for t in lower])
    owner, left = np.repeat(np.arange(len(lower)), sizes), np.repeat(np.cumsum(sizes), sizes) - np.arange(len(chars))
    grams, owners = [], []
    for length in LENGTHS:
        rolled = np.zeros(max(0, len(chars) - length + 1), np.uint64)
        for k in range(length):
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + chars[k:k + len(rolled)]
        inside = left[:len(rolled)] >= length
        grams.append(mix(rolled[inside] + np.uint64(length)) >> np.uint64(20))
        owners.append(owner[:len(rolled)][inside])
    return np.concatenate(grams), np.concatenate(owners)


def _features(texts: pa.ChunkedArray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text (of those ``known``), with the text's place."""
    grams, owner = _grams(texts)
    if known is not None:
        keep = contains(known, grams << np.uint64(20))
        grams, owner = grams[keep], owner[keep]
    both = np.unique(grams << np.uint64(20) | owner.astype(np.uint64))
    return both >> np.uint64(20), (both & _PLACE).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and other texts with each n-gram."""
    for batch in batches:
        for part in slices(batch, "text"):
            grams, owner = _features(part["text"])
            toxic = part["toxic"].to_numpy()[owner]
            first = np.flatnonzero(np.diff(grams, prepend=grams[:1] + np.uint64(1))) if len(grams) else np.zeros(0, np.int64)
            counts = np.add.reduceat(np.stack([toxic, 1 - toxic]), first, axis=1) if len(first) else np.zeros((2, 0))
            yield pa.RecordBatch.from_arrays([pa.array(grams[first].astype(np.int64)), *map(pa.array, counts.astype(np.int64))],
                                             ["gram", "toxic", "other"])


def train(texts: DataFrame, max_texts: int = TRAINING_TEXTS, features: int = FEATURES) -> Model:
    """Learn from ``texts`` (doc_id, text, toxic 0/1).

    Rows without a label are left out.  Of more than ``max_texts`` labelled
    texts about that many are used, drawn by a hash.  Without texts of both
    classes, every score is the share of toxic texts (one half if there are none).
    """
    texts = texts.where("toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("long"))
    texts = _drawn(texts, texts.count(), max_texts)
    toxic, other = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, other = toxic or 0, other or 0
    if not toxic or not other:
        return Model(np.zeros(0, np.uint64), np.zeros(0), float(np.log((toxic + 0.5) / (other + 0.5))) if toxic + other else 0.0)
    counts = (texts.mapInArrow(_count_grams, "gram long, toxic long, other long").groupBy("gram")
              .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") + F.col("other") >= MIN_TEXTS))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("other") + 1) / (other + 2))
    counts = counts.withColumns({"ratio": ratio, "evidence": _evidence(F.col("toxic"), F.col("other"), toxic, other)})
    best = (counts.where(F.col("evidence") >= MIN_EVIDENCE).orderBy(F.desc("evidence"), "gram")
            .limit(features).toPandas().sort_values("gram"))
    grams, ratios = best["gram"].to_numpy().astype(np.uint64), best["ratio"].to_numpy()
    known = grams << np.uint64(20)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, owner = _features(part["text"], known)
                order = np.argsort(owner, kind="stable")
                edges = np.searchsorted(owner[order], np.arange(part.num_rows + 1)).astype(np.int32)
                places = np.searchsorted(grams, found[order]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part["toxic"].combine_chunks(), pa.ListArray.from_arrays(edges, places)],
                                                 ["toxic", "features"])

    data = texts.mapInArrow(rows, "toxic long, features array<int>").toArrow()
    weights, bias = _regress(data, ratios)
    return Model(grams, weights * ratios, bias)


def _evidence(toxic: Column, other: Column, all_toxic: int, all_other: int) -> Column:
    """How surely an n-gram is more, or less, frequent in toxic texts: the statistic of a likelihood ratio test."""
    share = (toxic + other) / (all_toxic + all_other)
    terms = [F.when(seen > 0, seen * F.log(seen / (n * rate))).otherwise(0.0)
             for x, n in ((toxic, all_toxic), (other, all_other)) for seen, rate in ((x, share), (F.lit(n) - x, 1 - share))]
    return 2 * sum(terms[1:], terms[0])


def _regress(data: pa.Table, scale: np.ndarray, steps: int = 400, lot: int = 512, penalty: float = 3e-4,
             rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression of ``toxic`` on sparse ``features`` of the given scales, fitted by Adam.

    Each step reads a lot of rows, drawn in a fixed shuffled order, so memory
    beside the data stays small.
    """
    data = data.combine_chunks().take(pa.array(np.random.default_rng(7).permutation(data.num_rows)))
    weights = np.zeros(len(scale) + 1)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    lots = -(-data.num_rows // lot)
    for turn in range(1, max(steps, 5 * lots) + 1):
        part = data.slice(turn % lots * lot, lot)
        lists, label = part["features"].combine_chunks(), part["toxic"].to_numpy()
        feature, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(label)), np.diff(lists.offsets.to_numpy()))
        logit = np.bincount(row, (weights[:-1] * scale)[feature], len(label)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label
        slope = np.append(np.bincount(feature, error[row], len(scale)) * scale, error.sum()) / len(label) + penalty * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.999 ** turn)) + 1e-8)
    return weights[:-1], float(weights[-1])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``, the chance from 0 to 1 that its whole ``text`` is toxic.

    A null or empty text has the score of a text without any known n-gram.
    """
    known = model.grams << np.uint64(20)
    names = [c for c in docs.columns if c != "toxicity"]
    docs = docs.select(*names)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, owner = _features(part["text"], known)
                logit = model.bias + np.bincount(owner, model.weights[np.searchsorted(model.grams, found)], part.num_rows)
                part = part.append_column("toxicity", pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30)))))
                yield from part.combine_chunks().to_batches()

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields)
    return docs.mapInArrow(judge, f"{schema}toxicity double")


def labelled(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Texts of ``docs`` that ``labels`` (doc_id, toxic 0/1) marks, as :func:`train` takes them.

    Of more than ``max_texts`` labels about that many are drawn by a hash before
    their texts are looked up.  So few are sent to the texts, which stay where
    they are read.  An id with both labels counts as toxic.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    chosen = _drawn(labels, labels.count(), max_texts).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _drawn(rows: DataFrame, total: int, most: int) -> DataFrame:
    """About ``most`` of ``total`` rows, by a hash of the id; all if there are no more."""
    return rows if total <= most else rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(most / total * (1 << 30)))

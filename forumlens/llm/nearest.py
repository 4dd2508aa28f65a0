"""Nearest neighbours by learned partitions.

A bounded sample of the vectors is joined into a graph of near neighbours, which
is cut into parts of equal size with few links between them.  A small classifier
learns the part of a vector.  It puts every vector into its most probable part
and sends every query to as many parts as held-out vectors of the sample needed
to find their neighbours.  There the cosine of each candidate is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.vectors import common_width, matrices

#: Vectors that the parts are learned from at most; drawn by hash if there are more.
TRAINING_VECTORS = 10_000
#: Vectors that a part should hold, and the most parts.
PART_ROWS, MOST_PARTS = 2_000, 1_024
#: Share of the neighbours of held-out vectors that the parts visited must hold.
RECALL = 0.97
#: Candidates and queries that one task compares at most.
CELL_ROWS, CELL_QUERIES = 100_000, 20_000
#: Links of a vector in the graph.
LINKS = 10


class Parts(NamedTuple):
    """A classifier of unit vectors, and the number of parts that a query visits."""

    width: int
    weights: np.ndarray  # a column for each part; the last row is the bias
    visits: int

    def scores(self, units: np.ndarray) -> np.ndarray:
        """The greater, the more probable the part."""
        return units @ self.weights[:-1] + self.weights[-1]


def _units(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def learn_parts(vectors: DataFrame, column: str = "embedding") -> Parts:
    """Parts for all ``vectors``, learned from about ``TRAINING_VECTORS`` of them."""
    vectors = vectors.select(column)
    width, total = common_width(vectors, column), vectors.count()
    if total > TRAINING_VECTORS:
        vectors = vectors.where(F.pmod(F.xxhash64(column), F.lit(1 << 30)) < int(TRAINING_VECTORS / total * (1 << 30)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, values in matrices(batches, column, width):
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in values], pa.binary())], ["vector"])

    rows = vectors.mapInArrow(pack, "vector binary").distinct().orderBy("vector").toArrow()["vector"]
    sample = np.frombuffer(b"".join(rows.to_pylist())).reshape(-1, max(width, 1))
    sample = _units(sample[np.abs(sample).max(axis=1) > 0])
    depth = int(np.clip(np.ceil(np.log2(max(1, total / PART_ROWS))), 0, np.log2(MOST_PARTS)))
    while depth and len(sample) < 4 * LINKS << depth:
        depth -= 1
    if not depth:
        return Parts(width, np.zeros((width + 1, 1)), 1)
    sample = sample[np.random.default_rng(7).permutation(len(sample))]
    held_out, learned = np.split(sample, [len(sample) // 10])
    links = _neighbours(learned, learned, LINKS + 1)[:, 1:]
    weights = _classifier(learned, _cut(learned, links, depth), 1 << depth)
    held = np.bincount(Parts(width, weights, 1).scores(learned).argmax(axis=1), minlength=1 << depth)
    weights = weights[:, held >= LINKS]  # so that every part has neighbours for a query
    parts = Parts(width, weights, weights.shape[1])
    home = parts.scores(learned).argmax(axis=1)
    order = np.argsort(-parts.scores(held_out), axis=1)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.broadcast_to(np.arange(parts.visits), order.shape), axis=1)
    needed = np.take_along_axis(place, home[_neighbours(held_out, learned, 5)], axis=1)
    return parts._replace(visits=int(np.quantile(needed, RECALL, method="higher")) + 1)


def _neighbours(units: np.ndarray, others: np.ndarray, count: int) -> np.ndarray:
    """The rows of ``others`` nearest to each of ``units``, nearest first."""
    found = []
    for k in range(0, len(units), 1_000):
        scores = units[k:k + 1_000] @ others.T
        best = np.argpartition(-scores, count, axis=1)[:, :count]
        found.append(np.take_along_axis(best, np.argsort(-np.take_along_axis(scores, best, axis=1), axis=1, kind="stable"), axis=1))
    return np.concatenate(found)


def _cut(units: np.ndarray, links: np.ndarray, depth: int) -> np.ndarray:
    """A part for each vector: the graph halved ``depth`` times, with few links cut and halves of equal size.

    A half begins as one side of the vectors' widest direction.  Then the vectors
    with most links to the other side change places, as many from either side.
    """
    part = np.zeros(len(units), np.int64)
    for _ in range(depth):
        side = np.zeros(len(units), np.int64)
        for k in range(part.max() + 1):
            inside = np.flatnonzero(part == k)
            rows = units[inside] - units[inside].mean(axis=0)
            along = rows @ np.linalg.svd(rows, full_matrices=False)[2][0]
            side[inside[np.argsort(along, kind="stable")[len(inside) // 2:]]] = 1
        known = part[links] == part[:, None]
        for _ in range(20):
            pull = _pull(side, links, known)
            for k in range(part.max() + 1):
                inside = np.flatnonzero(part == k)
                left, right = (inside[side[inside] == s] for s in (0, 1))
                left, right = left[np.argsort(-pull[left], kind="stable")], right[np.argsort(pull[right], kind="stable")]
                n = min(len(left), len(right))
                gain = pull[left[:n]] - pull[right[:n]]
                swap = np.flatnonzero(gain > 0)[:max(1, n // 10)]
                side[left[swap]], side[right[swap]] = 1, 0
        part = 2 * part + side
    return part


def _pull(side: np.ndarray, links: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Links of each vector to side 1 less those to side 0, in both directions, within its part."""
    sign = 2 * side - 1
    back = np.bincount(links[known], np.repeat(sign, links.shape[1]).reshape(links.shape)[known], len(side))
    return (sign[links] * known).sum(axis=1) + back


def _classifier(units: np.ndarray, part: np.ndarray, parts: int, steps: int = 600, lot: int = 1_024, rate: float = 0.05) -> np.ndarray:
    """Weights of a logistic regression of ``part`` on the vectors, fitted by Adam."""
    rows, rng = np.column_stack([units, np.ones(len(units))]), np.random.default_rng(7)
    weights = np.zeros((rows.shape[1], parts))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, steps + 1):
        drawn = rng.integers(0, len(rows), lot)
        logit = rows[drawn] @ weights
        chance = np.exp(logit - logit.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(lot), part[drawn]] -= 1
        slope = rows[drawn].T @ chance / lot + 1e-5 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(spread / (1 - 0.999 ** turn)) + 1e-8)
    return weights


def find_nearest(vectors: DataFrame, asked: Column, parts: Parts, count: int = 5, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """The ``count`` vectors of greatest cosine found for every row where ``asked`` is true, other than the row itself.

    Returns query_id, rank (from 1), vec_id and score; of equal scores the smaller
    id comes first, and a query has fewer rows only where there are fewer other
    vectors.  Rows of one id count as one vector.  Null vectors, zero vectors,
    those with a null or non-finite entry and those of another length than the
    commonest take no part, nor do rows without an id.  An empty table gives no rows.
    """
    rows = vectors.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(column).alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"))
    kind = rows.schema["vector"].dataType.simpleString()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, values in matrices(batches, "vector", parts.width):
            table, values = _without_zeros(table, values)
            scores = parts.scores(_units(values))
            least = _least_copies(table["id"].to_numpy(), values, count + 1)
            ask = np.flatnonzero(table["asked"].to_numpy(zero_copy_only=False))
            visited = np.argsort(-scores[ask], axis=1, kind="stable")[:, :parts.visits]
            row = np.concatenate([least, np.repeat(ask, visited.shape[1])])
            part = np.concatenate([scores[least].argmax(axis=1), visited.ravel()]).astype(np.int32)
            sent = table.select(["id", "vector"]).take(pa.array(row)).append_column("part", pa.array(part)) \
                .append_column("asked", pa.array(np.arange(len(row)) >= len(least)))
            yield from sent.combine_chunks().to_batches()

    routed = rows.mapInArrow(route, f"id long, vector {kind}, part int, asked boolean")
    sizes = routed.groupBy("part").agg(F.ceil(F.count_if(~F.col("asked")) / CELL_ROWS).alias("across"),
                                       F.ceil(F.count_if("asked") / CELL_QUERIES).alias("down")).where("across > 0 and down > 0")

    def lots(all_of: Column, number: str) -> Column:
        """One lot by hash, or each of them where a row must meet ``all_of`` the others."""
        one = F.array(F.pmod(F.xxhash64("id"), F.col(number)))
        return F.explode(F.when(all_of, F.sequence(F.lit(0), F.col(number) - 1)).otherwise(one)).alias(number)

    cells = routed.join(F.broadcast(sizes), "part").select("id", "vector", "part", "asked", "down", lots(F.col("asked"), "across")) \
        .select("id", "vector", "part", "asked", "across", lots(~F.col("asked"), "down"))

    def compare(cell: pa.Table) -> pa.Table:
        return _compare(cell, parts.width, count)

    found = cells.groupBy("part", "across", "down").applyInArrow(compare, "query_id long, vec_id long, score double")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(first)) \
        .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _without_zeros(table: pa.Table, values: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    some = np.abs(values).max(axis=1, initial=0) > 0
    return table.filter(pa.array(some)), values[some]


def _least_copies(ids: np.ndarray, values: np.ndarray, most: int) -> np.ndarray:
    """Rows to keep so that of equal vectors only the ``most`` with the smallest ids stay: no query can want more."""
    order = np.argsort(ids, kind="stable")
    _, same = np.unique(np.ascontiguousarray(values[order]).view(np.dtype((np.void, values.itemsize * values.shape[1]))).ravel(), return_inverse=True)
    grouped = np.argsort(same, kind="stable")
    place = np.arange(len(ids)) - np.searchsorted(same[grouped], same[grouped])
    return np.sort(order[grouped[place < most]])


def _compare(cell: pa.Table, width: int, count: int) -> pa.Table:
    """The nearest candidates of a cell to each of its queries."""
    (table, values), = matrices(iter(cell.combine_chunks().to_batches()), "vector", width)
    ids, ask = table["id"].to_numpy(), table["asked"].to_numpy(zero_copy_only=False)
    own, queries, values, asked = ids[ask], _units(values[ask]), values[~ask], values[ask]
    ids = ids[~ask]
    keep = _least_copies(ids, values, count + 1)
    ids, values = ids[keep], values[keep]
    units, sizes = _units(values), np.linalg.norm(values, axis=1)
    found = []
    for k in range(0, len(queries), 500):
        best = np.argsort(-(queries[k:k + 500] @ units.T), axis=1)[:, :3 * count]
        near, query = values[best], asked[k:k + 500]
        score = (near * query[:, None, :]).sum(axis=2) / (sizes[best] * np.linalg.norm(query, axis=1)[:, None])
        score[ids[best] == own[k:k + 500, None]] = -np.inf
        order = np.lexsort((ids[best], -score), axis=1)[:, :count]
        best, score = np.take_along_axis(best, order, axis=1), np.take_along_axis(score, order, axis=1)
        real = np.isfinite(score)
        found.append((np.repeat(own[k:k + 500], real.sum(axis=1)), ids[best][real], score[real]))
    return pa.table([np.concatenate(c) for c in zip(*found, strict=True)] if found else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())],
                    names=["query_id", "vec_id", "score"])

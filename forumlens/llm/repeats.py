"""Passages that occur more than once in a corpus, found and cut out.

Runs of words (k-mers) are the edges of a De Bruijn graph of the corpus.  A
hash samples them so that every window holds at least one, and each leads to
the next one in its text.  Where an edge always leads to the same next edge,
and that one always follows it, the two lie on a nonbranching path: all texts
that hold one hold both.  Spark joins compact such paths, so a passage comes
back to its texts as its first edge and a length.  There, source coordinates
show which windows lie on a repeated path and so repeat in full.  Windows that
reach beyond a path's ends are looked up by their own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.blocks import (BLOCK_BYTES, REPEATS_SCHEMA, answered, contains, number_blocks, repeat_questions, repeated_keys)
from forumlens.llm.words import Words, rolling, slices, span_hashes, text_bytes, split_words, window_starts
from forumlens.session import shared_dir


def _edge_length(length: int) -> int:
    """Words of an edge: so many that two sampled neighbours leave no gap between them."""
    return length // 2 + 1


def _edges(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Window starts and the edge that stands for each; the places of all sampled edges, and these edges."""
    run = _edge_length(length)
    starts = window_starts(words.offsets, length)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts, np.zeros(0, np.uint64)
    at = np.arange(len(words.hashes) - run + 1)
    runs = span_hashes(words.hashes, at, at + run)
    width = length - run + 1
    least = rolling(np.minimum, runs, width)
    chosen = np.zeros(len(least) + 2 * (width - 1), np.uint64)
    chosen[width - 1 + starts] = least[starts]
    used = np.flatnonzero(runs == rolling(np.maximum, chosen, width))
    return starts, least[starts], used, runs[used]


def _steps(table: pa.Table, length: int) -> pa.Table:
    """Each edge of some texts with its number and the edge after it; ``gap`` is 0 where that differs or a text ends."""
    words = split_words(*text_bytes(table["text"]))
    _, _, at, edges = _edges(words, length)
    text = np.searchsorted(words.offsets, at, side="right")
    after, gap = np.roll(edges, -1), np.where(text == np.roll(text, -1), np.roll(at, -1) - at, 0)
    gap[-1:] = 0
    order = np.lexsort((gap, after, edges))
    edges, after, gap = edges[order], after[order], gap[order]
    distinct, first, counts = np.unique(edges, return_index=True, return_counts=True)
    last = first + counts - 1
    same = (after[first] == after[last]) & (gap[first] == gap[last])
    return pa.table({"edge": distinct.view(np.int64), "next": after[first].view(np.int64),
                     "gap": pa.array(np.where(same, gap[first], 0), pa.int32()), "n": counts})


def _places(table: pa.Table, length: int) -> pa.Table:
    """The edges of some texts with the block of the text that holds them."""
    words = split_words(*text_bytes(table["text"]))
    _, _, at, edges = _edges(words, length)
    text = np.searchsorted(words.offsets, at, side="right") - 1
    return pa.table({"block": table["block"].to_numpy()[text], "edge": edges.view(np.int64)})


def _where_they_lie(texts: DataFrame, function: Callable[[pa.Table, int], pa.Table], length: int, schema: str) -> DataFrame:
    """Rows that ``function`` makes of the texts, a few megabytes at a time and without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield from function(part, length).to_batches()

    return texts.select("block", "text").mapInArrow(run, schema)


def compact_paths(steps: DataFrame) -> DataFrame:
    """Nonbranching paths of the edges that occur more than once: ``head`` (first edge) and ``edges`` (how many).

    ``steps`` has rows (edge, next, gap, n).  In each turn, pieces of paths that
    draw heads and have a piece after them take it in, unless it moves on itself,
    which removes a quarter of the links.  It ends when a twentieth of the links is
    left: a path in several pieces only takes more rows.  A piece that stays is
    joined by its own head, so ends of paths don't meet in one task, and every
    turn leaves as many partitions as one join has.
    """
    shared_dir(steps.sparkSession)
    repeated = (steps.groupBy("edge").agg(F.sum("n").alias("n"), F.min("next").alias("next"), F.max("next").alias("other"),
                                          F.min("gap").alias("gap"), F.max("gap").alias("widest"))
                .where("n > 1").selectExpr("edge", "n", "if(next = other and gap = widest and gap > 0, next, null) as next").checkpoint())
    followers = repeated.selectExpr("edge as follower", "n as times")
    pieces = (repeated.join(followers, F.coalesce("next", "edge") == F.col("follower"), "left")
              .selectExpr("edge as head", "if(n = times, next, null) as next", "1L as edges").checkpoint())
    links, turn = [pieces.where("next is not null").count()], 0
    while links[-1] > links[0] // 20:
        turn += 1
        moves = (F.pmod(F.xxhash64("head", F.lit(turn)), F.lit(2)) == 1) & F.col("next").isNotNull()
        taken = pieces.where(~moves).selectExpr("head as own", "next as beyond", "edges as more")
        pieces = (pieces.where(moves).join(taken, F.col("next") == F.col("own"), "full")
                  .selectExpr("coalesce(head, own) as head", "if(own is null, next, beyond) as next",
                              "coalesce(edges, 0L) + coalesce(more, 0L) as edges").checkpoint())
        links.append(pieces.where("next is not null").count())
    return pieces.select("head", "edges")


def _on_paths(words: Words, length: int, paths: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows, which of them lie on one repeated path, and which others hold a repeated edge."""
    starts, least, at, edges = _edges(words, length)
    heads, sizes = paths["head"].to_numpy().view(np.uint64), paths["edges"].to_numpy()
    order = np.argsort(heads)
    heads, sizes = heads[order], sizes[order]
    first = np.flatnonzero(contains(heads, edges))
    if not len(first):
        return starts, np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    last = first + sizes[np.searchsorted(heads, edges[first])] - 1
    begins, ends = at[first], at[last] + _edge_length(length)
    path = np.searchsorted(begins, starts, side="right") - 1
    inside = (path >= 0) & (ends[path] >= starts + length)
    marks = np.zeros(len(edges) + 1, np.int64)
    np.add.at(marks, first, 1)
    np.add.at(marks, last + 1, -1)
    repeated = np.unique(edges[np.cumsum(marks[:-1]) > 0])
    return starts, inside, ~inside & contains(repeated, least)


def remove_repeats(docs: DataFrame, length: int = 35, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut every word of a window of ``length`` words that starts at another place too.

    ``docs`` needs ``doc_id`` and ``text``; its other columns are returned as
    they are, except for any named like the new ones.  New columns: ``n_words``,
    ``n_removed``, ``kept_text`` (words left, joined by one space), ``spans``
    (array of first and last+1 word of each removed stretch) and
    ``kept_sha256``.  Windows are judged on the input, within one document;
    all copies of a passage go, the same document's included.  A null or empty
    text has no words.  Repeated rows are documents of their own and so repeat
    each other.
    """
    own = ["block", "n_words", "n_removed", "kept_text", "spans", "kept_sha256"]
    numbered, n = number_blocks(docs.drop(*own), block_bytes)
    texts = numbered.repartition(n, "block")
    names = texts.columns

    def ask_windows(table: pa.Table, paths: pa.Table) -> pa.Table:
        if not table.num_rows:
            return repeat_questions(0, np.zeros(0, np.uint64), n)
        words = split_words(*text_bytes(table["text"]))
        starts, _, unsure = _on_paths(words, length, paths)
        starts = starts[unsure]
        return repeat_questions(table["block"][0].as_py(), span_hashes(words.hashes, starts, starts + length), n)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        data, offsets = text_bytes(table["text"])
        words = split_words(data, offsets)
        on_path = pc.is_valid(answers["head"])
        starts, inside, unsure = _on_paths(words, length, answers.filter(on_path))
        unsure = np.flatnonzero(unsure)
        windows = span_hashes(words.hashes, starts[unsure], starts[unsure] + length)
        inside[unsure] = contains(answered(answers.filter(pc.invert(on_path))), windows)
        starts = starts[inside]
        cover = np.zeros(len(words.hashes) + 1, np.int32)
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + length, -1)
        gone = np.cumsum(cover[:-1]) > 0
        raw, kept, spans, counts = data.tobytes(), [], [], []
        for first, last in zip(words.offsets, words.offsets[1:], strict=False):
            off = gone[first:last]
            left = np.flatnonzero(~off) + first
            kept.append(b" ".join([raw[a:b] for a, b in zip(words.starts[left].tolist(), words.ends[left].tolist(), strict=True)]))
            spans.append(np.flatnonzero(np.diff(off, prepend=False, append=False)).reshape(-1, 2).tolist() if off.any() else [])
            counts.append((last - first, int(off.sum())))
        out = table.select(names[:-1])
        for name, column in (("n_words", pa.array([c[0] for c in counts], pa.int64())),
                             ("n_removed", pa.array([c[1] for c in counts], pa.int64())),
                             ("kept_text", pa.array(kept, pa.binary()).cast(pa.string())),
                             ("spans", pa.array(spans, pa.list_(pa.list_(pa.int32())))),
                             ("kept_sha256", pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()))):
            out = out.append_column(name, column)
        return out

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema.fields[:-1])
    groups = texts.groupBy("block")
    paths = compact_paths(_where_they_lie(numbered, _steps, length, "edge long, next long, gap int, n long"))
    places = _where_they_lie(numbered, _places, length, "block int, edge long").distinct()
    paths = places.join(paths.withColumnRenamed("head", "edge"), "edge").selectExpr("block", "edge as head", "edges").checkpoint()
    windows = repeated_keys(groups.cogroup(paths.groupBy("block")).applyInArrow(ask_windows, REPEATS_SCHEMA), n)
    answers = windows.unionByName(paths, allowMissingColumns=True).repartition(n, "block")
    return groups.cogroup(answers.groupBy("block")).applyInArrow(
        cut, f"{schema}, n_words long, n_removed long, kept_text string, spans array<array<int>>, kept_sha256 string")

"""Fingerprints of texts that tell which paragraphs two versions don't share.

A text is a set of paragraph digests: paragraphs end at line breaks, and long
ones also after words that a hash picks, so that an edit changes the digests
near it only.  The set is folded into an invertible Bloom lookup table: every
digest is added to three cells of counts and sums.  Subtracting two tables
cancels what the texts share, and peeling cells that hold one digest recovers
the rest.  Where too many digests differ for the table, both texts are folded
into larger tables until peeling succeeds.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.blocks import BLOCK_BYTES
from forumlens.llm.words import mix, span_hashes, split_words, text_bytes

#: Cells of a fingerprint; enough to recover about 15 differing paragraphs.
CELLS = 24
#: A paragraph ends after one word in so many, besides line breaks.
WORDS_PER_CUT = 8
_SALTS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


class Digests(NamedTuple):
    """Distinct paragraph digests of many texts, text by text."""

    values: np.ndarray
    owner: np.ndarray
    counts: np.ndarray


class Tables(NamedTuple):
    """Lookup tables of many texts, one row each."""

    counts: np.ndarray
    sums: np.ndarray
    checks: np.ndarray


def paragraph_digests(texts: pa.Array | pa.ChunkedArray) -> Digests:
    """Digests of every text's paragraphs; null is empty."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    n = len(words.hashes)
    ends = words.hashes % np.uint64(WORDS_PER_CUT) == 0
    breaks = np.flatnonzero(data == 10)
    ends[np.searchsorted(words.starts, breaks)[np.searchsorted(words.starts, breaks) > 0] - 1] = True
    ends[words.offsets[1:][words.offsets[1:] > 0] - 1] = True
    last = np.flatnonzero(ends) + 1
    first = np.concatenate([[0], last[:-1]]).astype(np.int64) if n else last
    values = span_hashes(words.hashes, first, last)
    owner = np.searchsorted(words.offsets, first, side="right") - 1
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return Digests(values[new], owner[new], np.bincount(owner[new], minlength=len(offsets) - 1))


def _cells(values: np.ndarray, cells: int) -> list[np.ndarray]:
    """The three cells of each digest, one in each third of a table; they change with its size."""
    third = cells // 3
    return [(mix(values * np.uint64(salt) + np.uint64(cells)) % np.uint64(third)).astype(np.int64) + k * third
            for k, salt in enumerate(_SALTS)]


def _add(tables: Tables, values: np.ndarray, owner: np.ndarray, signs: np.ndarray) -> None:
    width = tables.counts.shape[1]
    amounts = signs.astype(np.uint64)  # -1 wraps round, as the sums do
    for cell in _cells(values, width):
        at = owner * width + cell
        np.add.at(tables.counts.ravel(), at, signs)
        np.add.at(tables.sums.ravel(), at, values * amounts)
        np.add.at(tables.checks.ravel(), at, mix(values) * amounts)


def fold(digests: Digests, texts: int, cells: int = CELLS) -> Tables:
    """One lookup table for each of ``texts`` texts."""
    tables = Tables(np.zeros((texts, cells), np.int64), *(np.zeros((texts, cells), np.uint64) for _ in range(2)))
    _add(tables, digests.values, digests.owner, np.ones(len(digests.values), np.int64))
    return tables


def peel(difference: Tables) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover what differs: digests, the row of each, its sign, and which rows came out whole."""
    found = []
    while True:
        row, cell = np.nonzero(np.abs(difference.counts) == 1)
        sign = difference.counts[row, cell]
        values = difference.sums[row, cell] * sign.astype(np.uint64)
        pure = difference.checks[row, cell] * sign.astype(np.uint64) == mix(values)
        if not pure.any():
            break
        once = pd.DataFrame({"row": row[pure], "value": values[pure], "sign": sign[pure]}).drop_duplicates(["row", "value"])
        row, values, sign = (once[c].to_numpy() for c in ("row", "value", "sign"))
        _add(difference, values, row, -sign)
        found.append((values, row, sign))
    whole = ~(difference.counts.any(1) | difference.sums.any(1))
    parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64)]
    return *parts, whole


def differences(old: Digests, new: Digests, left: np.ndarray, right: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Digests only in text ``left[i]`` of ``old`` and only in text ``right[i]`` of ``new``, for every i."""
    result: list = [None] * len(left)
    todo, cells = np.arange(len(left)), CELLS
    starts = [np.concatenate([[0], np.cumsum(d.counts)]) for d in (old, new)]
    while len(todo):
        tables = Tables(np.zeros((len(todo), cells), np.int64), *(np.zeros((len(todo), cells), np.uint64) for _ in range(2)))
        for digests, side, start, sign in ((old, left, starts[0], 1), (new, right, starts[1], -1)):
            counts = digests.counts[side[todo]]
            owner = np.repeat(np.arange(len(todo)), counts)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(start[side[todo]], counts)
            _add(tables, digests.values[at], owner, np.full(len(at), sign))
        values, row, sign, whole = peel(tables)
        order = np.argsort(row, kind="stable")
        values, sign = values[order], sign[order]
        edges = np.searchsorted(row[order], np.arange(len(todo) + 1))
        for k in np.flatnonzero(whole):
            own, s = values[edges[k]:edges[k + 1]], sign[edges[k]:edges[k + 1]]
            result[todo[k]] = (own[s > 0], own[s < 0])
        todo, cells = todo[~whole], cells * 4
    return result


def likeness(shared_out: int, first: int, second: int) -> float:
    """Share of paragraphs in common, given how many differ and how many each text has; 1 for two empty texts."""
    return (first + second - shared_out) / (first + second) if first + second else 1.0


def encode(tables: Tables) -> list[str]:
    """Tables as text."""
    cells = np.concatenate([tables.counts.astype("<i2").view(np.uint8), tables.sums.astype("<u8").view(np.uint8),
                            tables.checks.astype("<u4").view(np.uint8)], axis=1)
    return [base64.b64encode(row.tobytes()).decode() for row in cells]


def compare_versions(pairs: DataFrame) -> DataFrame:
    """Compare the columns ``old`` and ``new`` of every row.

    Returns the other columns and ``removed``, ``added`` (arrays of paragraph
    digests found in one version only) and ``likeness`` (0 to 1).  Null is
    empty; two empty texts are alike.
    """
    names = [c for c in pairs.columns if c not in ("old", "new", "removed", "added", "likeness")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old, new = (paragraph_digests(batch.column(c)) for c in ("old", "new"))
            at = np.arange(batch.num_rows)
            found = differences(old, new, at, at)
            alike = [likeness(len(a) + len(b), *n) for (a, b), *n in zip(found, old.counts, new.counts, strict=True)]
            signed = [pa.array([x[k].view(np.int64) for x in found], pa.list_(pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *signed, pa.array(alike, pa.float64())],
                                             [*names, "removed", "added", "likeness"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pairs.select(names).schema.fields)
    return pairs.select(*names, "old", "new").mapInArrow(compare, f"{schema}removed array<long>, added array<long>, likeness double")


def _with_neighbours(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Documents in blocks of consecutive ids, each with the first document of the block after it (``guest``).

    Quantiles of the ids bound the blocks; only ids and lengths are read for them.
    """
    total, top = docs.agg(F.sum(F.octet_length("text")), F.max("doc_id")).first()
    n = int((total or 0) // block_bytes) + 1
    cuts = docs.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)], 20 * n + 1000)).first()[0] if n > 1 else []
    bounds = np.unique(np.array([*(cuts or []), *([] if top is None else [top])], np.int64))

    def places(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        values = ids.fillna(0).to_numpy(np.int64)
        own = np.where(known, np.searchsorted(bounds, values), 0)
        leads = known & (bounds[np.minimum(own, len(bounds) - 1)] == values) if len(bounds) else known
        return pd.Series([[int(b), (int(b) + 1) % len(bounds)] if lead else [int(b)] for b, lead in zip(own, leads, strict=True)])

    placed = docs.select("doc_id", "text", F.posexplode(F.pandas_udf(places, "array<int>")("doc_id")).alias("guest", "block"))
    return placed.repartition(n, "block")


def edited_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Fingerprint every text, an edited version of it, and their likeness.

    Documents (doc_id, text) stand in descending order of id, null last, and
    the first follows the last.  The edited version replaces the last third of
    a text by the beginning of the next one.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    A null text is empty.  Repeated ids are ordered by text.
    """
    def fingerprint(table: pa.Table) -> pa.Table:
        table = table.set_column(1, "text", pc.fill_null(table["text"], ""))
        table = table.take(pc.sort_indices(table, [("guest", "ascending"), ("doc_id", "descending"), ("text", "ascending")]))
        n = pc.sum(pc.equal(table["guest"], 0)).as_py() or 0
        texts = table["text"].to_pylist()
        texts = texts[:n + 1] if len(texts) > n else [*texts, texts[0]]
        edited = [a[:len(a) - len(a) // 3] + b[:len(a) // 3] for a, b in zip(texts, texts[1:], strict=False)]
        own, new = paragraph_digests(pa.array(texts, pa.string())), paragraph_digests(pa.array(edited, pa.string()))
        at = np.arange(n)
        near = [[likeness(len(a) + len(b), own.counts[i], other.counts[j]) for i, j, (a, b) in
                 zip(at, to, differences(own, other, at, to), strict=True)] for other, to in ((new, at), (own, at + 1))]
        return pa.table({"doc_id": table["doc_id"][:n], "n_chars": pa.array(map(len, texts[:n]), pa.int64()),
                         "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                         "fingerprint": encode(fold(own, n + 1))[:n], "edited_fingerprint": encode(fold(new, n)),
                         "near_edited": pa.array(near[0], pa.float64()), "near_next": pa.array(near[1], pa.float64())})

    # A block without documents of its own can't arise: each bound is the id of a document in it.
    return _with_neighbours(docs, block_bytes).groupBy("block").applyInArrow(
        lambda table: fingerprint(table.select(["doc_id", "text", "guest"])),
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")

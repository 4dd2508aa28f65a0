"""Documents dealt into blocks, and questions that blocks put to the whole corpus.

Some operators need a corpus-wide answer for every word or window of a text:
"does this occur anywhere else?".  Shuffling every occurrence would move many
times the corpus.  Instead a block of documents asks once for each distinct key
it holds, the keys meet in parts of the key space, and the answers come back to
the block.  A block has about the same bytes at every corpus size, and so has a
part, so no task outgrows its memory; a key that every document holds arrives
as one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block.
BLOCK_BYTES = 8_000_000


def number_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` (with doc_id and text) where they lie, each with its ``block``, and the number of blocks.

    Documents are dealt by a hash of id and length.  Only lengths are read to
    set the number of blocks.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(total // block_bytes) + 1
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n)).cast("int")), n


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The documents of :func:`number_blocks` shuffled into their blocks, and the number of blocks."""
    numbered, n = number_blocks(docs, block_bytes)
    return numbered.repartition(n, "block"), n


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys, stored byte plane by byte plane, which shuffle compression shrinks well."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The keys of :func:`pack`."""
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Cut sorted keys, spread evenly over 64 bits, into the parts of the key space that hold any."""
    if not len(keys) or parts == 1:
        return iter([(0, slice(0, len(keys)))] if len(keys) else [])
    part, first = np.unique(keys // np.uint64((1 << 64) // parts + 1), return_index=True)
    edges = [*first.tolist(), len(keys)]
    return ((k, slice(a, b)) for k, a, b in zip(part.tolist(), edges, edges[1:], strict=False))


def contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which ``values`` are among the sorted keys ``known``; a bitmap settles most of them."""
    found = np.zeros(len(values), bool)
    if len(known) and len(values):
        shift, bits = np.uint64(42), np.zeros(1 << 22, bool)
        bits[known >> shift] = True
        maybe = np.flatnonzero(bits[values >> shift])
        at = np.minimum(np.searchsorted(known, values[maybe]), len(known) - 1)
        found[maybe] = known[at] == values[maybe]
    return found


#: Columns of a question: keys of one block in one part, and those it holds more than once.
REPEATS_SCHEMA = "block int, part int, keys binary, repeats binary"


def repeat_questions(block: int, keys: np.ndarray, parts: int) -> pa.Table:
    """Ask which of ``keys`` (one per occurrence, evenly spread hashes) occur more than once in the corpus."""
    distinct, counts = np.unique(keys, return_counts=True)
    rows = [(block, part, pack(distinct[cut]), np.packbits(counts[cut] > 1).tobytes())
            for part, cut in by_part(distinct, parts)]
    return table_of(rows, [pa.int32(), pa.int32(), pa.binary(), pa.binary()], ["block", "part", "keys", "repeats"])


def _repeat_answers(asked: pa.Table) -> pa.Table:
    """For each block, those of its keys that occur more than once."""
    keys = [unpack(x) for x in asked["keys"].to_pylist()]
    own = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(k)).astype(bool)
           for x, k in zip(asked["repeats"].to_pylist(), keys, strict=True)]
    every = np.concatenate([*keys, *(k[o] for k, o in zip(keys, own, strict=True))])
    every.sort()
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    rows = [(block, pack(k[contains(twice, k)])) for block, k in zip(asked["block"].to_pylist(), keys, strict=True)]
    return table_of(rows, [pa.int32(), pa.binary()], ["block", "keys"])


def repeated_keys(questions: DataFrame, blocks: int) -> DataFrame:
    """Answers to :func:`repeat_questions`: rows (block, keys)."""
    return questions.repartition(blocks, "part").groupBy("part").applyInArrow(_repeat_answers, "block int, keys binary")


def answered(answers: pa.Table) -> np.ndarray:
    """All keys that came back to a block, sorted."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(unpack(x) for x in answers["keys"].to_pylist())]))


def table_of(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.Table:
    """An Arrow table from rows."""
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

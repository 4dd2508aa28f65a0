"""How probable texts are under a context-tree model learned from a corpus.

The model codes a text byte by byte and each byte bit by bit.  For every bit,
the bytes before it are contexts of depth 0 to :data:`DEPTH`; each context has
a Krichevsky-Trofimov estimate from the bits that followed it in training.
Context-tree weighting mixes the estimates of all depths, by how well each
context alone or its longer ones together would have coded the training texts.

The counts are as many as the corpus has different byte strings, so they stay
in Spark: blocks of documents ask for the strings they hold (see ``blocks``),
strings with the same nearest bytes meet to weigh their contexts, and the
probabilities return to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlens.llm.blocks import by_part, in_blocks, pack, table_of, unpack
from forumlens.llm.words import lower_ascii, mix, slices, split_words, text_bytes

#: Bytes of context.
DEPTH = 5
#: A byte that no UTF-8 text holds stands before and after each text.
EDGE = 0xFF
_SPREAD = 0x9E3779B97F4B | 1
_GATHER = pow(_SPREAD, -1, 1 << 48)
_LOW = np.uint64((1 << 48) - 1)
_END = np.uint64(0x632BE59BD9B4E019)


def _spread(keys: np.ndarray, factor: int) -> np.ndarray:
    """Permute 48-bit keys so that their leading bits are even; undone with the inverse factor."""
    return keys * np.uint64(factor) & _LOW


def byte_strings(texts: pa.Array | pa.ChunkedArray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the lower-cased texts and the end of each: its context, nearest byte first, then the byte.

    Returns the strings as numbers, text after text, and how many each text has.
    ``depth`` is 7 at most: a string is read as one 64-bit number.
    """
    data, offsets = text_bytes(texts)
    edges = (offsets + depth * np.arange(len(offsets)))[:, None] + np.arange(depth)
    last = np.ones(len(data) + edges.size, bool)  # where the last byte of a string stands
    last[edges] = False
    padded = np.full(len(last) + 8, EDGE, np.uint8)
    padded[:-8][last] = lower_ascii(data)
    last[edges[1:, 0]] = True
    read = np.ndarray(len(last) - depth, "<u8", padded, strides=(1,))[last[depth:]]
    context = read & np.uint64((1 << 8 * depth) - 1)
    return context << np.uint64(8) | read >> np.uint64(8 * depth) & np.uint64(255), np.diff(offsets) + 1


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts under the Krichevsky-Trofimov estimator."""
    def log_gamma(x: np.ndarray) -> np.ndarray:
        shifted = x + 5
        series = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + 1 / (12 * shifted) - 1 / (360 * shifted ** 3)
        return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4))

    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def weigh(keys: np.ndarray, counts: np.ndarray, depth: int, stop: int) -> tuple[np.ndarray, np.ndarray, list]:
    """Chance of each byte string's bits under the contexts of depth ``stop`` and more.

    ``keys`` are distinct strings of ``depth`` + 1 bytes with their counts.
    Returns, for 8 bits of each string, the chance that the bit is one and
    whether its contexts were seen at all, and the levels, deepest first: for
    each level its nodes (context and leading bits), their weight against longer
    contexts and their own estimate.  A context that training never saw passes
    the estimate of the next shorter one on.
    """
    byte = keys & np.uint64(255)
    places = np.arange(8, dtype=np.uint64)
    leading = (np.uint64(1) << places) | (byte[:, None] >> (np.uint64(8) - places))
    bits = (byte[:, None] >> (np.uint64(7) - places) & np.uint64(1)).astype(bool).ravel()
    nodes, place = np.unique(((keys >> np.uint64(8))[:, None] << np.uint64(8) | leading).ravel(), return_inverse=True)
    weight = np.repeat(counts.astype(float), 8)
    ones, both = np.bincount(place, weight * bits, len(nodes)), np.bincount(place, weight, len(nodes))
    coded = own = _log_kt(both - ones, ones)
    chance, seen = (ones + 0.5) / (both + 1), both > 0
    levels = [(nodes, np.ones(len(nodes)), chance)]
    at = np.arange(len(nodes))
    for _ in range(depth - stop):
        nodes, up = np.unique(nodes >> np.uint64(16) << np.uint64(8) | nodes & np.uint64(255), return_inverse=True)
        ones, both = np.bincount(up, ones, len(nodes)), np.bincount(up, both, len(nodes))
        own = _log_kt(both - ones, ones)
        longer = np.bincount(up, coded, len(nodes))
        coded = np.logaddexp(own, longer) - np.log(2)
        alone = np.exp(own - np.log(2) - coded)
        estimate = (ones + 0.5) / (both + 1)
        levels.append((nodes, alone, estimate))
        at = up[at]
        chance = np.where(seen, alone[at] * estimate[at] + (1 - alone[at]) * chance, estimate[at])
        seen = both[at] > 0
    return chance[place], seen[place], levels


def _top(texts: DataFrame) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Weights and estimates of the contexts of one byte and of none, at most 65,536 nodes.

    They are weighed against contexts of two bytes.  At most 2**24 counts reach
    the driver, however large the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 8_000_000):
                keys, counts = np.unique(byte_strings(part["text"], 2)[0].astype(np.uint32), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(counts)], ["key", "n"])

    counts = texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return weigh(counts["key"].to_numpy().astype(np.uint64), counts["n"].to_numpy(), 2, 0)[2][1:]


def _log_chances(keys: np.ndarray, counts: np.ndarray, top: list) -> np.ndarray:
    """Log10 probability of the last byte of each string after the others."""
    chance, seen, _ = weigh(keys, counts, DEPTH, 2)
    byte, places = keys & np.uint64(255), np.arange(8, dtype=np.uint64)
    leading = (np.uint64(1) << places) | (byte[:, None] >> (np.uint64(8) - places))
    for (nodes, alone, estimate), context in zip(top, (keys >> np.uint64(40), keys * np.uint64(0)), strict=True):
        wanted = (context[:, None] << np.uint64(8) | leading).ravel()
        at = np.minimum(np.searchsorted(nodes, wanted), max(0, len(nodes) - 1))
        there = nodes[at] == wanted if len(nodes) else np.zeros(len(wanted), bool)
        if len(nodes):
            chance = np.where(there, np.where(seen, alone[at] * estimate[at] + (1 - alone[at]) * chance, estimate[at]), chance)
        seen = there
    chance = np.where(seen, chance, 0.5)
    bits = (byte[:, None] >> (np.uint64(7) - places) & np.uint64(1)).astype(bool).ravel()
    return np.log10(np.where(bits, chance, 1 - chance)).reshape(-1, 8).sum(1)


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the lower-cased texts with an end after each text, and the place of each one's text."""
    data, offsets = text_bytes(texts)
    words = split_words(lower_ascii(data), offsets)
    texts = np.arange(len(offsets) - 1)
    return (np.concatenate([words.hashes, np.full(len(texts), _END)]), np.concatenate([np.repeat(texts, np.diff(words.offsets)), texts]))


def _distinct(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and how often each occurs in texts to learn from."""
    distinct = np.unique(keys)
    known, counts = np.unique(keys[learned], return_counts=True)
    full = np.zeros(len(distinct), np.uint32)
    full[np.searchsorted(distinct, known)] = counts
    return distinct, full


def _spread_strings(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The byte strings of the texts, spread evenly over 64 bits of which the lowest 16 are free, and how many each text has."""
    keys, lengths = byte_strings(texts, DEPTH)
    return _spread(keys, _SPREAD) << np.uint64(16), lengths


def _first(ordered: np.ndarray) -> np.ndarray:
    """Where each string first stands among sorted ones, whatever their lowest 16 bits hold."""
    return np.flatnonzero(np.concatenate([[True], (ordered[1:] ^ ordered[:-1]) > np.uint64(0xFFFF)]))


def _distinct_strings(keys: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """:func:`_distinct` for spread strings: the mark of a text to learn from is sorted along in the free bits."""
    both, times = np.unique(keys | learned.astype(np.uint64), return_counts=True)
    first = _first(both)
    return both[first] & ~np.uint64(1), np.add.reduceat(np.where(both & np.uint64(1), times, 0), first).astype(np.uint32)


def sum_by_text(keys: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the values of each text's spread strings; ``values`` has one for each distinct string, in order.

    The number of the text is sorted along in the free bits, for 65,536 texts at a time.
    """
    ends, runs = np.cumsum(lengths), []
    for k in range(0, len(lengths), 1 << 16):
        own = lengths[k:k + (1 << 16)]
        end = ends[k + len(own) - 1]
        both = keys[end - own.sum():end] | np.repeat(np.arange(len(own), dtype=np.uint64), own)
        both.sort()
        runs.append((both, _first(both), len(own)))
    distinct = np.unique(np.concatenate([both[first] >> np.uint64(16) for both, first, _ in runs]))
    return np.concatenate([
        np.bincount(both.astype(np.uint16),
                    np.repeat(values[np.searchsorted(distinct, both[first] >> np.uint64(16))], np.diff(first, append=len(both))), size)
        for both, first, size in runs])


_ASKED = ["block", "part", "kind", "keys", "counts"]
_ASKED_TYPES = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
_STRINGS, _WORDS = 0, 1


def _ask(table: pa.Table, parts: int) -> pa.Table:
    """The byte strings and words of a block, with their counts in its training texts."""
    learned = table["learned"].to_numpy(zero_copy_only=False)
    block, rows = table["block"][0].as_py(), []
    strings, lengths = _spread_strings(table["text"])
    words, owner = _tokens(table["text"])
    for kind, (distinct, counts) in ((_STRINGS, _distinct_strings(strings, np.repeat(learned, lengths))),
                                     (_WORDS, _distinct(words, learned[owner]))):
        rows += [(block, part, kind, pack(distinct[cut]), counts[cut].tobytes()) for part, cut in by_part(distinct, parts)]
    return table_of(rows, _ASKED_TYPES, _ASKED)


def _sum(table: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of one kind over all blocks, with their counts."""
    own = [(unpack(k), np.frombuffer(c, np.uint32)) for k, c, x in
           zip(*(table[n].to_pylist() for n in ("keys", "counts", "kind")), strict=True) if x == kind]
    keys = np.concatenate([np.zeros(0, np.uint64), *(k for k, _ in own)])
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, np.concatenate([np.zeros(0), *(c for _, c in own)]), len(distinct)).astype(np.int64)


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text), learning from the rows that ``learned`` marks.

    A-Z count as lower case.  Returns ``doc_id``; ``score``, the context-tree
    model's log10 probability of the text and its end; ``n_bytes``; and, for
    comparison, a model of single words: ``n_tokens`` (words and one end),
    ``n_known`` (of those seen in training), ``train_tokens`` and
    ``base_score``, with one added to each count.  A null text is empty, and a
    row for which ``learned`` is null is not learned from.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    top = _top(docs.where("learned"))
    texts, n = in_blocks(docs)

    def collect(table: pa.Table) -> pa.Table:
        """Sum the counts of a part; strings go on to the family of their two nearest bytes."""
        keys, counts = _sum(table, _STRINGS)
        keys = _spread(keys >> np.uint64(16), _GATHER)
        family = mix(keys >> np.uint64(32)) % np.uint64(n)
        order = np.lexsort((keys, family))
        keys, counts, family = keys[order], counts[order], family[order]
        edges = np.searchsorted(family, np.arange(n + 1, dtype=np.uint64))
        _, words = _sum(table, _WORDS)
        part = table["part"][0].as_py()
        rows = [(part, i, pack(keys[a:b]), counts[a:b].tobytes(), 0, 0)
                for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
        rows.append((part, None, None, None, int((words > 0).sum()), int(words.sum())))
        return table_of(rows, [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64()],
                        ["part", "family", "keys", "counts", "vocabulary", "tokens"])

    def judge(table: pa.Table) -> pa.Table:
        """Probabilities of a family's strings, for the parts that they came from."""
        own = [(unpack(k), np.frombuffer(c, np.int64)) for k, c in zip(table["keys"].to_pylist(), table["counts"].to_pylist(), strict=True)]
        chances = _log_chances(np.concatenate([k for k, _ in own]), np.concatenate([c for _, c in own]), top).astype(np.float32)
        cuts = np.split(chances, np.cumsum([len(k) for k, _ in own])[:-1])
        return table_of([(p, k, c.tobytes()) for p, k, c in zip(table["part"].to_pylist(), table["keys"].to_pylist(), cuts, strict=True)],
                        [pa.int32(), pa.binary(), pa.binary()], ["part", "keys", "chances"])

    def answer(table: pa.Table, judged: pa.Table) -> pa.Table:
        """Values of each block's keys, in the order in which it asked."""
        strings = np.concatenate([np.zeros(0, np.uint64), *(_spread(unpack(k), _SPREAD) << np.uint64(16) for k in judged["keys"].to_pylist())])
        chances = np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(c, np.float32) for c in judged["chances"].to_pylist())])
        order = np.argsort(strings)
        words, counts = _sum(table, _WORDS)
        known = {_STRINGS: (strings[order], chances[order]), _WORDS: (words, counts.astype(np.float32))}
        rows = []
        for block, part, kind, keys in zip(*(table[c].to_pylist() for c in _ASKED[:4]), strict=True):
            ordered, values = known[kind]
            rows.append((block, part, kind, values[np.searchsorted(ordered, unpack(keys))].tobytes()))
        return table_of(rows, _ASKED_TYPES[:4], [*_ASKED[:3], "answers"])

    def total(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Sum the values of each text's bytes and words."""
        size = table.num_rows
        values: dict[int, list] = {_STRINGS: [], _WORDS: []}
        for _, kind, own in sorted(zip(*(answers[c].to_pylist() for c in ("part", "kind", "answers")), strict=True), key=lambda r: r[:2]):
            values[kind].append(np.frombuffer(own, np.float32))
        strings, lengths = _spread_strings(table["text"])
        score = sum_by_text(strings, lengths, np.concatenate(values[_STRINGS]))
        words, owner = _tokens(table["text"])
        counts = np.concatenate(values[_WORDS])[np.unique(words, return_inverse=True)[1]]
        return pa.table({"doc_id": table["doc_id"], "learned": table["learned"], "score": score, "n_bytes": lengths - 1,
                         "n_tokens": np.bincount(owner, minlength=size), "n_known": np.bincount(owner[counts > 0], minlength=size),
                         "log_counts": np.bincount(owner, np.log10(counts.astype(float) + 1), size)})

    blocks = texts.groupBy("block")
    asked = blocks.applyInArrow(lambda t: _ask(t, n), "block int, part int, kind int, keys binary, counts binary").repartition(n, "part")
    sums = asked.groupBy("part").applyInArrow(collect, "part int, family int, keys binary, counts binary, vocabulary long, tokens long")
    judged = (sums.where("family is not null").repartition(n, "family").groupBy("family")
              .applyInArrow(judge, "part int, keys binary, chances binary").repartition(n, "part"))
    answers = (asked.groupBy("part").cogroup(judged.groupBy("part"))
               .applyInArrow(answer, "block int, part int, kind int, answers binary").repartition(n, "block"))
    scored = blocks.cogroup(answers.groupBy("block")).applyInArrow(
        total, "doc_id long, learned boolean, score double, n_bytes long, n_tokens long, n_known long, log_counts double")
    totals = sums.agg(F.struct(F.sum("vocabulary").alias("vocabulary"), F.sum("tokens").alias("tokens"))).scalar()
    return (scored.withColumn("totals", totals).withColumn("train_tokens", F.col("totals.tokens"))
            .withColumn("base_score", F.col("log_counts") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("totals.vocabulary") + 1))
            .drop("log_counts", "totals"))

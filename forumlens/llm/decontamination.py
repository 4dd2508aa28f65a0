"""Finding test items inside training documents.

The items form an inverted index with BM25 weights.  Each stretch of a
document is a query against it, and all items above a threshold are wanted.
Items stand in blocks that keep the greatest weight of each word; a stretch
whose summed greatest weights stay below the threshold is done with the whole
block.  Items retrieved are verified: the item's question and its answer must
both be there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.words import Words, slices, span_hashes, split_words, text_bytes

#: Part of an item's greatest possible score that a stretch of text must reach.
THRESHOLD = 0.6
#: Words in a shingle, and the share of a question's shingles and of an answer's words that must be found.  A question
#: too short for shingles that survive a change must stand there word by word, with one edit from ``EDITED`` words on.
SHINGLE, QUESTION_SHARE, ANSWER_SHARE, EDITED = 5, 0.5, 0.5, 5
#: Bytes of item texts in one index; more items make more indexes, each of which reads the documents once.
INDEX_BYTES = 8_000_000
#: Blocks of items in an index, at most.
BLOCKS = 32
#: Only letters, digits and non-ASCII characters belong to words; A-Z become lower case.
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)], np.uint8)


class Index(NamedTuple):
    """Test items of similar length."""

    items: np.ndarray         # ids
    terms: np.ndarray         # distinct words, in order
    starts: np.ndarray        # first posting of each word
    postings: np.ndarray      # items by word
    weights: np.ndarray       # BM25 weight of the word in the item, as a part of the item's greatest score
    block_weights: np.ndarray  # greatest weight of each word in each block of items
    block_size: int
    stretch: int              # words of the longest item
    questions: list[np.ndarray]  # words of each, in order
    answers: list[np.ndarray]


def _words(texts: pa.Array | pa.ChunkedArray) -> Words:
    data, offsets = text_bytes(texts)
    return split_words(_FOLD[data], offsets)


def _shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Distinct runs of ``length`` words."""
    starts = np.arange(len(hashes) - length + 1)
    return np.unique(span_hashes(hashes, starts, starts + length))


def _question_share(question: np.ndarray, span: np.ndarray) -> tuple[float, bool]:
    """The share of a question that stands in ``span``, and whether that is enough."""
    if len(question) >= 3 * SHINGLE - 2:
        share = _share(_shingles(question, SHINGLE), _shingles(span, SHINGLE))
        return share, share >= QUESTION_SHARE
    found = _in_order(question, span)
    return found / max(len(question), 1), found >= len(question) - (len(question) >= EDITED)


def _in_order(words: np.ndarray, span: np.ndarray) -> int:
    """Most of ``words`` that stand in ``span`` in order and without a gap, but for one word more or less at one place."""
    n = len(words)
    ends = np.zeros(n + 1, bool)
    at = np.arange(len(span) + n + 1)[:, None] + np.arange(n)
    there = np.concatenate([ends[:n], np.ones(len(span), bool), ends[:n], ends[:n]])
    equal = np.concatenate([ends[:n], span, ends[:n], ends[:n]]).astype(np.uint64)[at] == words
    before = np.cumsum(np.pad(equal & there[at], ((1, 1), (1, 0))), axis=1)
    after = before[:, -1:] - before
    return int(max((before[1:-1] + after[1 + step:len(after) - 1 + step]).max(initial=0) for step in (-1, 0, 1)))


def build_indexes(ids: list[int], texts: list[str]) -> list[Index]:
    """Index test items, those of similar length together.  An item's last sentence is its answer."""
    words = _words(pa.array(texts, pa.string()))
    counts = np.diff(words.offsets)
    kind = np.ceil(np.log2(np.maximum(counts, 1)) / 2)
    return [_index(np.array(ids), texts, words, np.flatnonzero((kind == k) & (counts > 0))) for k in np.unique(kind[counts > 0])]


def _index(ids: np.ndarray, texts: list[str], words: Words, own: np.ndarray, k1: float = 1.2, b: float = 0.75) -> Index:
    spans = [words.hashes[words.offsets[i]:words.offsets[i + 1]] for i in own]
    sizes = np.array([len(s) for s in spans])
    item = np.repeat(np.arange(len(own)), sizes)
    pairs, counts = np.unique(np.stack([np.concatenate(spans), item.astype(np.uint64)], 1), axis=0, return_counts=True)
    terms, term, spread = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
    posting = pairs[:, 1].astype(np.int64)
    rarity = np.log(1 + (len(own) - spread + 0.5) / (spread + 0.5))
    weights = rarity[term] * counts * (k1 + 1) / (counts + k1 * (1 - b + b * sizes[posting] / sizes.mean()))
    weights = (weights / np.bincount(posting, weights)[posting]).astype(np.float32)
    block_size = -(-len(own) // BLOCKS)
    greatest = np.zeros((len(terms), -(-len(own) // block_size)), np.float32)
    np.maximum.at(greatest, (term, posting // block_size), weights)
    questions, answers = [], []
    for i, span in zip(own, spans, strict=True):
        body = texts[i].rstrip().rstrip(".!?")
        cut = max(body.rfind(mark) for mark in (". ", "? ", "! ", "\n"))
        last = len(_words(pa.array([body[cut + 1:]])).hashes) if cut >= 0 else 0
        questions.append(span[:len(span) - last])
        answers.append(np.unique(span[len(span) - last:]))
    return Index(ids[own], terms, np.concatenate([[0], np.cumsum(spread)]), posting, weights, greatest, block_size,
                 int(sizes.max()), questions, answers)


def search(texts: pa.ChunkedArray, index: Index) -> Iterator[tuple[int, int, float, float, float]]:
    """Verified items in ``texts``: place of the text, item id, score, share of the question and of the answer."""
    words = _words(texts)
    counts = np.diff(words.offsets)
    # Stretches as long as the longest item; two neighbours always hold a whole item.
    per_text = -(-counts // index.stretch)
    first = np.concatenate([[0], np.cumsum(per_text)])
    text_of = np.repeat(np.arange(len(counts)), counts)
    stretch = first[text_of] + (np.arange(len(text_of)) - words.offsets[text_of]) // index.stretch
    term = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    known = index.terms[term] == words.hashes
    held = np.unique(stretch[known] * len(index.terms) + term[known])
    stretch, term = held // len(index.terms), held % len(index.terms)
    edges = np.searchsorted(stretch, np.arange(first[-1] + 1))
    bound = np.zeros((first[-1] + 1, index.block_weights.shape[1]), np.float32)
    filled = np.flatnonzero(np.diff(edges))
    if len(filled):
        bound[filled] = np.add.reduceat(index.block_weights[term], edges[filled])
    owner = np.repeat(np.arange(len(counts)), per_text)
    followed = np.append(owner[1:] == owner[:-1], [False] * (len(owner) > 0))
    both = bound[:-1] + bound[1:] * followed[:, None]
    for at in np.flatnonzero((both >= THRESHOLD).any(1)).tolist():
        own = np.unique(term[edges[at]:edges[at + 1 + bool(followed[at])]])
        sizes = index.starts[own + 1] - index.starts[own]
        place = np.repeat(index.starts[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        place = place[both[at][index.postings[place] // index.block_size] >= THRESHOLD]
        scores = np.bincount(index.postings[place], index.weights[place], len(index.items))
        begin = words.offsets[owner[at]] + (at - first[owner[at]]) * index.stretch
        for item in np.flatnonzero(scores >= THRESHOLD).tolist():
            span = words.hashes[begin:min(begin + 2 * index.stretch, words.offsets[owner[at] + 1])]
            (question, enough), answer = _question_share(index.questions[item], span), _share(index.answers[item], span)
            if enough and answer >= ANSWER_SHARE:
                yield int(owner[at]), int(index.items[item]), float(scores[item]), question, answer


def _share(wanted: np.ndarray, there: np.ndarray) -> float:
    return float(np.isin(wanted, there).mean()) if len(wanted) else 1.0


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Test items of ``benchmark`` (item_id, text) that stand in ``docs`` (doc_id, text).

    Returns ``doc_id, item_id, score, question_share, answer_share``, one row
    for each document and item.  Null and empty texts hold nothing and are
    found nowhere.  Rows that repeat an id count as one document.  Items are
    read in lots of bounded size, and the documents once for each lot.
    """
    items = benchmark.where("item_id is not null and length(trim(text)) > 0").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    lots = size // INDEX_BYTES + 1
    found = None
    for lot in range(lots):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(lots)) == lot).orderBy("item_id", "text").collect()
        part = docs.select("doc_id", "text").mapInArrow(_searcher(build_indexes([r[0] for r in rows], [r[1] for r in rows])),
                                                        "doc_id long, item_id long, score double, question_share double, answer_share double")
        found = part if found is None else found.union(part)
    best = [F.max(c).alias(c) for c in ("score", "question_share", "answer_share")]
    return found.groupBy("doc_id", "item_id").agg(*best)


def _searcher(indexes: list[Index]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = part["doc_id"].to_pylist()
                found = [(ids[k], *hit) for index in indexes for k, *hit in search(part["text"], index)]
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                columns = zip(*found, strict=True) if found else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 ["doc_id", "item_id", "score", "question_share", "answer_share"])

    return run

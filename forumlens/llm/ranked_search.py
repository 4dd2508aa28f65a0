"""Ranked search of all documents for a set of texts, with an index stratified by document length.

A document counts in a score only by its length normaliser m and by how often it
holds each term.  Each task therefore indexes its documents by strata of equal m
and, within a stratum, by the frequency of a term, and computes an impact once
for each m and frequency.  The greatest impacts of a stratum bound the scores of
its documents; strata are visited by falling bound until none can reach the
documents found so far.  Only the best of every task are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlens.llm.words import Words, lower_ascii, slices, split_words, text_bytes

#: Bytes of searched text that are sought at a time; more are taken in several rounds.
LOT_BYTES = 4_000_000
#: Postings that a task indexes at a time.
INDEX_POSTINGS = 2_000_000
#: Scale of the impacts, and how much a term's repetition and a document's length weigh in them.
SCALE, TERM, LENGTH = 1_000_000_000, 1_000, 20


class Wanted(NamedTuple):
    """Searched texts as terms: item k holds ``terms[edges[k]:edges[k + 1]]``, places in ``known``."""

    ids: np.ndarray
    edges: np.ndarray
    terms: np.ndarray
    known: np.ndarray  # hashes of all terms, sorted


class Corpus(NamedTuple):
    """Figures of all documents."""

    documents: int       # with one term at least
    length: int          # terms of all of them, with repeats
    weights: np.ndarray  # of each wanted term


def terms_of(column: pa.Array | pa.ChunkedArray) -> Words:
    """Terms of texts: runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    data, offsets = text_bytes(column)
    data = lower_ascii(data)
    term = (data >= 128) | (data >= 48) & (data <= 57) | (data >= 97) & (data <= 122)
    return split_words(np.where(term, data, np.uint8(32)), offsets)


def search(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` documents of ``docs`` (doc_id, text) with the highest score above 0 for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores are ordered by
    doc_id.  A null or empty text has no terms, so it finds nothing and is not
    found.  Rows of one item_id are one item with the terms of all; repeated rows
    of ``docs`` are documents of their own.  Rows without an id are left out, but
    documents without one count in the corpus figures.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    lots = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // LOT_BYTES) + 1
    found = reduce(DataFrame.unionByName, (
        _search_lot(docs, _wanted(items.where(F.pmod(F.xxhash64("item_id"), F.lit(lots)) == lot)), count) for lot in range(lots)))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def _wanted(items: DataFrame) -> Wanted:
    rows = items.toArrow()
    words, ids = terms_of(rows["text"]), rows["item_id"].to_numpy()
    known, terms = np.unique(words.hashes, return_inverse=True)
    distinct = np.unique(np.stack([np.repeat(ids, np.diff(words.offsets)), terms]), axis=1)
    ids, edges = np.unique(distinct[0], return_index=True)
    return Wanted(ids, np.append(edges, distinct.shape[1]), distinct[1], known)


def _postings(texts: pa.ChunkedArray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and (text, known term, frequency) for every known term that it holds."""
    words = terms_of(texts)
    lengths = np.diff(words.offsets)
    place = np.searchsorted(known, words.hashes)
    hit = np.flatnonzero(known[np.minimum(place, len(known) - 1)] == words.hashes) if len(known) else np.zeros(0, np.int64)
    both, tf = np.unique(np.repeat(np.arange(len(lengths)), lengths)[hit] << 32 | place[hit], return_counts=True)
    return lengths, both >> 32, both & 0xFFFFFFFF, tf


def _corpus(docs: DataFrame, wanted: Wanted) -> Corpus:
    """Count documents and terms, in one pass over all texts."""
    size = len(wanted.known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                lengths, _, term, _ = _postings(part["text"], wanted.known)
                counts += np.append(np.bincount(term, minlength=size), [(lengths > 0).sum(), lengths.sum()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(counts)], ["place", "n"])

    rows = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).orderBy("place").collect()
    *held, documents, length = [r.n for r in rows] or [0] * (size + 2)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * np.array(held, float) + 1))).astype(np.int64)
    return Corpus(documents, length, weights)


def _search_lot(docs: DataFrame, wanted: Wanted, count: int) -> DataFrame:
    """The best documents of every task for each wanted item."""
    corpus = _corpus(docs, wanted)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, postings, rows, size = [], [], 0, 0
        for batch in batches:
            for part in slices(batch, "text"):
                part = part.filter(part["doc_id"].is_valid())
                lengths, text, term, tf = _postings(part["text"], wanted.known)
                documents.append((part["doc_id"].to_numpy(), 50 + 50 * lengths * corpus.documents // max(corpus.length, 1)))
                postings.append((text + rows, term, tf))
                rows, size = rows + part.num_rows, size + len(text)
                if size >= INDEX_POSTINGS:
                    yield _best(documents, postings, wanted, corpus, count)
                    documents, postings, rows, size = [], [], 0, 0
        if size:
            yield _best(documents, postings, wanted, corpus, count)

    return docs.mapInArrow(find, "item_id long, doc_id long, score long")


class Strata(NamedTuple):
    """An index of some documents.

    Postings are ordered by term, stratum and frequency.  ``first`` holds where
    each list, the postings of a term in a stratum, begins.
    """

    documents: np.ndarray  # ids
    sizes: np.ndarray      # documents in each stratum
    document: np.ndarray   # of each posting
    impact: np.ndarray     # of each posting
    first: np.ndarray
    stratum: np.ndarray    # of each list
    most: np.ndarray       # greatest impact in each list
    lists: np.ndarray      # first list of each term, and the number of lists at the end


def index(doc_ids: np.ndarray, norm: np.ndarray, document: np.ndarray, term: np.ndarray, tf: np.ndarray, terms: int) -> Strata:
    """Index postings (place of the document, term, frequency) of documents with the given ids and normalisers."""
    norms, stratum = np.unique(norm, return_inverse=True)
    order = np.lexsort((tf, stratum[document], term))
    document_of, term_of, tf_of = document[order], term[order], tf[order]
    stratum_of = stratum[document_of]
    new_list = np.append(True, (np.diff(term_of) != 0) | (np.diff(stratum_of) != 0))
    first_equal = np.flatnonzero(new_list | np.append(True, np.diff(tf_of) != 0))
    frequency = tf_of[first_equal]
    impact = SCALE * frequency // (TERM * frequency + LENGTH * norms[stratum_of[first_equal]])
    impact = np.repeat(impact, np.diff(np.append(first_equal, len(order))))
    first = np.append(np.flatnonzero(new_list), len(order))
    return Strata(doc_ids, np.bincount(stratum, minlength=len(norms)), document_of, impact, first, stratum_of[first[:-1]],
                  impact[first[1:] - 1], np.searchsorted(term_of[first[:-1]], np.arange(terms + 1)))


def best_documents(found: Strata, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``count`` best documents for distinct ``terms`` of the given weights."""
    lists = _ranges(found.lists[terms], found.lists[terms + 1])
    weight = np.repeat(weights, found.lists[terms + 1] - found.lists[terms])
    bound = np.bincount(found.stratum[lists], weight * found.most[lists], len(found.sizes))
    visits = np.argsort(-bound, kind="stable")
    visits = visits[bound[visits] > 0]
    seen = np.cumsum(found.sizes[visits])
    ids, scores, least, at, wanted = np.zeros(0, np.int64), np.zeros(0, np.int64), 1, 0, 4 * count
    while at < len(visits) and bound[visits[at]] >= least:
        end = max(at + 1, int(np.searchsorted(seen, wanted)))
        chosen = np.zeros(len(found.sizes), bool)
        chosen[visits[at:end]] = True
        some = chosen[found.stratum[lists]]
        start, stop = found.first[lists[some]], found.first[lists[some] + 1]
        places = _ranges(start, stop)
        score = np.bincount(found.document[places], found.impact[places] * np.repeat(weight[some], stop - start))
        good = np.flatnonzero(score >= least)
        ids, scores = np.append(ids, found.documents[good]), np.append(scores, score[good].astype(np.int64))
        order = np.lexsort((ids, -scores))[:count]
        ids, scores = ids[order], scores[order]
        least = max(1, int(scores[-1])) if len(ids) == count else 1
        at, wanted = end, 4 * wanted
    return ids, scores


def _ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``start`` up to its ``stop``, one range after the other."""
    sizes = stop - start
    return np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _best(documents: list[tuple], postings: list[tuple], wanted: Wanted, corpus: Corpus, count: int) -> pa.RecordBatch:
    """Index the documents and look every item up."""
    found = index(*(np.concatenate(column) for held in (documents, postings) for column in zip(*held, strict=True)), len(wanted.known))
    rows = []
    for k, item in enumerate(wanted.ids):
        terms = wanted.terms[wanted.edges[k]:wanted.edges[k + 1]]
        ids, scores = best_documents(found, terms, corpus.weights[terms], count)
        rows.append((np.full(len(ids), item), ids, scores))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*rows, strict=True)], ["item_id", "doc_id", "score"])

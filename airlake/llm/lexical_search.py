"""Ranked lexical search of all documents for each of many items, by two trees that are searched together.

A document's coordinate for a term is the term's saturated frequency in it, an item's coordinate is the term's
weight times its frequency in the item; the score is their inner product. Similar documents lie next to
each other in a tree whose nodes hold the largest value of each coordinate, and so do similar items. The product of
two nodes is therefore no less than any score between their leaves: if it is below the weakest result that the
items of the node have so far, the whole pair of batches is left out, and no result is lost.

Spark reduces documents to their counts of the items' terms once, sums the collection's statistics from these, and
searches each partition by itself; each task returns the best of its documents, which are then ranked.
All values are whole numbers below 2 ** 53, so products of matrices are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.llm.text import row_sums, text_runs, token_hashes, tokens
from airlake.session import stored

#: Terms are runs of ASCII letters and digits and of all bytes of other characters.
TERMS = np.zeros(256, np.uint8)
TERMS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_DOC_LEAF, _ITEM_LEAF = 32, 8
#: Cells of a matrix of documents (8 bytes each), and terms of the items that are searched together in one.
_CELLS, _COLUMNS = 1 << 22, 4096
_NO_ID = 2**63 - 1


class Rows(NamedTuple):
    """Sparse rows: row i has the values of the terms from bounds[i] to bounds[i + 1]."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, order: np.ndarray) -> Rows:
        sizes = np.diff(self.bounds)[order]
        bounds = np.append(0, np.cumsum(sizes))
        at = np.repeat(self.bounds[:-1][order] - bounds[:-1], sizes) + np.arange(bounds[-1])
        return Rows(bounds, self.terms[at], self.values[at])

    def matrix(self, columns: np.ndarray) -> np.ndarray:
        """The rows' values for some terms, given in order."""
        out = np.zeros((len(self.bounds) - 1, len(columns)))
        at = np.minimum(np.searchsorted(columns, self.terms), len(columns) - 1)
        known = columns[at] == self.terms
        out[np.repeat(np.arange(len(out)), np.diff(self.bounds))[known], at[known]] = self.values[known]
        return out


def _counts(column: pa.Array, vocabulary: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, Rows]]:
    """The number of terms of each text, and its counts of the terms of a vocabulary (hashes in order), run by run.

    Without a vocabulary all terms are counted, by their hashes.
    """
    for first, last, data, offsets in text_runs(column):
        found = tokens(data, offsets, TERMS)
        hashes, sizes = token_hashes(data, found), np.diff(found.bounds)
        known = np.unique(hashes) if vocabulary is None else vocabulary
        if not len(known):
            yield sizes, Rows(np.zeros(last - first + 1, np.int64), hashes[:0], sizes[:0])
            continue
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        own = known[at] == hashes
        keys, counts = np.unique((np.repeat(np.arange(last - first), sizes) * len(known) + at)[own], return_counts=True)
        terms = keys % len(known)
        yield sizes, Rows(np.searchsorted(keys // len(known), np.arange(last - first + 1)), known[terms] if vocabulary is None else terms, counts)


def _document_counts(vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for sizes, rows in _counts(batch["text"], vocabulary):
            ends = pa.array(rows.bounds, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (rows.terms, rows.values)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(sizes)), pa.array(sizes, pa.int64()), *lists],
                                             ["doc_id", "n_terms", "terms", "counts"])
            first += len(sizes)


def _alike(places: np.ndarray, leaf: int) -> np.ndarray:
    """An order in which rows that lie close to each other are neighbours; halves hold whole leaves."""
    if len(places) <= leaf:
        return np.arange(len(places))
    order = np.argsort(places[:, places.var(0).argmax()], kind="stable")
    half = -(-len(order) // (2 * leaf)) * leaf
    return np.concatenate([part[_alike(places[part], leaf)] for part in (order[:half], order[half:])])


def _by_likeness(rows: Rows, leaf: int) -> np.ndarray:
    """The same for sparse rows, by a random projection that the terms' numbers determine."""
    angles = rows.terms[:, None].astype(np.float64) * np.sqrt([2.0, 3, 5, 7, 11, 13, 17, 19])
    return _alike(row_sums(np.cos(2 * np.pi * angles) * rows.values[:, None], rows.bounds), leaf)


def _maxima(matrix: np.ndarray, leaf: int) -> list[np.ndarray]:
    """The coordinates' maxima for each leaf, for each pair of leaves, and so on up to the root."""
    levels = [np.maximum.reduceat(matrix, np.arange(0, len(matrix), leaf))]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2)))
    return levels


class _Group:
    """Some items with few terms in all, their tree, and their best documents so far."""

    def __init__(self, items: Rows, numbers: np.ndarray, k: int):
        self.numbers, self.columns = numbers, np.unique(items.terms)
        self.matrix = items.matrix(self.columns)
        self.levels = _maxima(self.matrix, _ITEM_LEAF)
        self.scores, self.ids = np.zeros((len(numbers), k)), np.full((len(numbers), k), _NO_ID)

    def search(self, docs: Rows, ids: np.ndarray) -> None:
        """Take the documents into account; pairs of nodes that can't hold a better one are left out."""
        self.docs, self.doc_ids = docs.matrix(self.columns), ids
        self.doc_levels = _maxima(self.docs, _DOC_LEAF)
        self._visit(len(self.levels) - 1, 0, len(self.doc_levels) - 1, 0)

    def _visit(self, level: int, node: int, doc_level: int, doc_node: int) -> None:
        items = slice(node * _ITEM_LEAF << level, (node + 1) * _ITEM_LEAF << level)
        if self.levels[level][node] @ self.doc_levels[doc_level][doc_node] < max(self.scores[items, -1].min(), 1):
            return
        if level == doc_level == 0:
            self._score(items, slice(doc_node * _DOC_LEAF, (doc_node + 1) * _DOC_LEAF))
        elif level > doc_level:
            for child in range(2 * node, min(2 * node + 2, len(self.levels[level - 1]))):
                self._visit(level - 1, child, doc_level, doc_node)
        else:
            nodes = self.doc_levels[doc_level - 1][2 * doc_node:2 * doc_node + 2]
            for child in np.argsort(-(nodes @ self.levels[level][node])):
                self._visit(level, node, doc_level - 1, 2 * doc_node + int(child))

    def _score(self, items: slice, docs: slice) -> None:
        new = self.matrix[items] @ self.docs[docs].T
        if (new >= np.maximum(self.scores[items, -1:], 1)).any():
            scores = np.append(self.scores[items], new, 1)
            ids = np.append(self.ids[items], np.broadcast_to(self.doc_ids[docs], new.shape), 1)
            best = np.lexsort((ids, -scores))[:, :self.scores.shape[1]]
            self.scores[items], self.ids[items] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def _groups(items: Rows, k: int) -> list[_Group]:
    """Similar items together, as many as have `_COLUMNS` terms, and one at least."""
    order, out, first = _by_likeness(items, _ITEM_LEAF), [], 0
    total = np.append(0, np.cumsum(np.diff(items.bounds)[order]))
    while first < len(order):
        last = max(first + 1, int(np.searchsorted(total, total[first] + _COLUMNS, "right")) - 1)
        out.append(_Group(items.take(order[first:last]), order[first:last], k))
        first = last
    return out


class _Search:
    """Searches the documents of a partition for the items; kept small enough to be sent to every task."""

    def __init__(self, items: Rows, n_docs: int, n_terms: int, k: int):
        self.items, self.n_docs, self.n_terms, self.k = items, n_docs, n_terms, k

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _groups(self.items, self.k)
        size = max(1, _CELLS // max([len(g.columns) for g in groups]))
        for batch in (b.slice(i, size) for b in batches for i in range(0, b.num_rows, size)):
            ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            lists, lengths = batch["terms"], batch["n_terms"].to_numpy()
            bounds = lists.offsets.to_numpy().astype(np.int64)
            terms, counts = lists.flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
            slowness = np.repeat(25 + 75 * lengths * self.n_docs // self.n_terms, np.diff(bounds))
            docs = Rows(bounds - bounds[0], terms, 10**9 * counts // (1000 * counts + 8 * slowness))
            order = _by_likeness(docs, _DOC_LEAF)
            for group in groups:
                group.search(docs.take(order), ids[order])
        for group in groups:
            item, at = np.nonzero(group.scores > 0)
            yield pa.RecordBatch.from_pydict({"item": group.numbers[item].astype(np.int64), "doc_id": group.ids[item, at],
                                              "score": group.scores[item, at].astype(np.int64)})


def _search_some(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Search all documents for items that the driver can hold."""
    spark, listed = docs.sparkSession, items.toArrow().combine_chunks()
    parts = [rows for chunk in listed["text"].chunks for _, rows in _counts(chunk)]
    sizes, terms, counts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*((np.diff(r.bounds), r.terms.view(np.int64), r.values) for r in parts), strict=True)) \
        if parts else (np.zeros(0, np.int64),) * 3
    vocabulary, terms = np.unique(terms.view(np.uint64), return_inverse=True)
    result = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    if not len(vocabulary):
        return spark.createDataFrame([], result)
    # Both passes over the documents need their counts; the texts are read once.
    reduced = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_document_counts, vocabulary), "doc_id long, n_terms long, terms array<int>, counts array<int>"), "term-counts")
    n_docs, n_terms = reduced.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    if not n_docs:
        return spark.createDataFrame([], result)
    holding = reduced.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[holding["term"].to_numpy()] = holding["count"].to_numpy()
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
    search = _Search(Rows(np.append(0, np.cumsum(sizes)), terms, counts * weights[terms]), n_docs, n_terms, k)
    best = reduced.mapInArrow(search, "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(listed)), pa.int64()), "item_id": listed["item_id"]}))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).join(names, "item").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10, most_bytes: int = 1 << 24) -> DataFrame:
    """The k documents with the highest scores for each item, among all documents: item_id, rank, doc_id and score.

    `docs` has doc_id (a whole number) and text, `items` item_id and text; other columns don't matter. Only scores above 0
    count; equal ones are ranked by ascending doc_id, null ids last. Rows of `docs` that repeat an id are
    documents of their own, and so are items that share an id but not a text. Null texts have no terms. The
    documents are searched once for every `most_bytes` of item texts, which bounds what driver and tasks hold.
    """
    items = items.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // most_bytes))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = [_search_some(docs, items.where(part == i), k) for i in range(parts)]
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def benchmark_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_documents(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark")))

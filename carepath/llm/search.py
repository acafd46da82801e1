"""Ranked search of whole documents by the words of many queries at once."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stages import small_batches, written
from .text import LETTER_WORDS, words

#: Queries that are scored together: at most this many, and this many bytes of text unless one is longer.
BLOCK_QUERIES, BLOCK_BYTES = 4096, 1 << 24
#: Queries, terms and documents of one multiplication.
TILE_QUERIES, TILE_TERMS, TILE_DOCUMENTS = 256, 4096, 512
#: No term adds more than its weight times this to a score.
MOST_IMPACT = 1_000_000
#: Sums of whole numbers below this are exact in float64.
EXACT = 2**53
#: Repeats of a term in a query are multiplied in two parts, the lower one below this.
REPEATS = 1 << 16


def query_blocks(queries: DataFrame) -> Iterator[list]:
    """The rows of (``query``, ``text``) in blocks of bounded size, which pass the driver one at a time."""
    block, size = [], 0
    for row in queries.select("query", "text").toLocalIterator():
        if block and (len(block) == BLOCK_QUERIES or size + len(row.text or "") > BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.text or "")
    if block:
        yield block


def _terms_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All terms of a block of queries, and for each query and term how often it occurs, as keys and counts."""
    found = [(w.hashes, w.text_of + w.first) for w in words(pa.array(texts, pa.string()), LETTER_WORDS)]
    hashes, owner = (np.concatenate([np.empty(0, kind), *x]) for kind, x in zip((np.uint64, np.int64), zip(*found, strict=True) if found else ([], []), strict=True))
    terms, at = np.unique(hashes, return_inverse=True)
    keys, counts = np.unique(owner * max(1, len(terms)) + at, return_counts=True)
    return terms, keys, counts


def postings(documents: DataFrame, terms) -> DataFrame:
    """``id``, ``n_terms`` and how often each of the broadcast ``terms`` occurs, for rows of (``id``, ``text``)."""

    def run(batches):
        known = terms.value
        for batch in batches:
            for found in words(batch.column("text"), LETTER_WORDS):
                at = np.minimum(np.searchsorted(known, found.hashes), max(0, len(known) - 1))
                here = known[at] == found.hashes if len(known) else np.zeros(len(at), bool)
                keys, counts = np.unique(found.text_of[here] * max(1, len(known)) + at[here], return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(found.counts) + 1) * max(1, len(known))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in ((keys % max(1, len(known))).astype(np.int32), counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(found.first, len(found.counts)), pa.array(found.counts.astype(np.int64)), *lists],
                    names=["id", "n_terms", "terms", "counts"])

    return documents.select("id", "text").transform(small_batches).mapInArrow(run, "id bigint, n_terms bigint, terms array<int>, counts array<bigint>")


class QueryTiles:
    """A block of queries as dense tiles, each over the terms that its own queries use.

    A tile takes terms only while no query's sum over them can reach ``EXACT``.
    """

    def __init__(self, queries: int, terms: int, keys: np.ndarray, counts: np.ndarray, weights: np.ndarray):
        self.queries, self.tiles = queries, []
        owner, term = keys // max(1, terms), keys % max(1, terms)
        use = weights[term] > 0
        owner, term, counts = owner[use], term[use], counts[use]
        for first in range(0, queries, TILE_QUERIES):
            a, b = np.searchsorted(owner, (first, first + TILE_QUERIES))
            for scale, part in ((1, counts[a:b] % REPEATS), (REPEATS, counts[a:b] // REPEATS)):
                there = part > 0
                columns, at = np.unique(term[a:b][there], return_inverse=True)
                most = np.zeros(len(columns), np.int64)
                np.maximum.at(most, at, part[there])
                start = total = 0
                for i, bound in enumerate([*(most * weights[columns] * MOST_IMPACT).tolist(), EXACT]):
                    if i > start and (total + bound >= EXACT or i - start == TILE_TERMS):
                        inside = (at >= start) & (at < i)
                        matrix = np.zeros((min(TILE_QUERIES, queries - first), i - start))
                        matrix[owner[a:b][there][inside] - first, at[inside] - start] = part[there][inside]
                        self.tiles.append((first, scale, columns[start:i], matrix))
                        start, total = i, 0
                    total += bound

    def scores(self, documents: int, owner: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Scores of all queries for a tile of documents, given the impacts of the documents' terms."""
        out = np.zeros((self.queries, documents), np.int64)
        for first, scale, columns, matrix in self.tiles:
            at = np.minimum(np.searchsorted(columns, term), len(columns) - 1)
            here = columns[at] == term
            dense = np.zeros((len(columns), documents))
            dense[at[here], owner[here]] = impact[here]
            out[first : first + len(matrix)] += scale * (matrix @ dense).astype(np.int64)
        return out


class Leaders:
    """The best documents so far of each query: highest scores first, equal ones by id."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.rows = [(np.empty(0, np.int64), np.empty(0, np.int64))] * queries
        self.least = np.ones(queries, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        query, at = np.nonzero(scores >= self.least[:, None])
        bounds = np.searchsorted(query, np.arange(len(self.rows) + 1))
        for q in np.unique(query):
            new = at[bounds[q] : bounds[q + 1]]
            id_, score = (np.concatenate(x) for x in zip(self.rows[q], (ids[new], scores[q, new]), strict=True))
            order = np.lexsort((id_, -score))[: self.most]
            self.rows[q] = id_[order], score[order]
            if len(order) == self.most:  # a later document of equal score may have a smaller id
                self.least[q] = score[order[-1]]

    def batch(self) -> pa.RecordBatch:
        query = np.repeat(np.arange(len(self.rows)), [len(x) for x, _ in self.rows])
        ids, scores = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*self.rows, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], names=["at", "id", "score"])


def _ranked_block(documents: DataFrame, block: list, most: int) -> DataFrame:
    """The best documents for one block of queries: ``at`` (the query's place), ``id``, ``score`` and ``rank``."""
    context = documents.sparkSession.sparkContext
    terms, keys, counts = _terms_of([row.text for row in block])
    shared = context.broadcast(terms)
    found = written(postings(documents, shared))
    n, length = (int(x or 0) for x in found.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first())
    holders = np.zeros(len(terms), np.int64)
    for batch in found.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow().to_batches():
        holders[np.asarray(batch.column(0))] = np.asarray(batch.column(1))
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    queries = context.broadcast((QueryTiles(len(block), len(terms), keys, counts, weights), weights))

    def run(batches):
        tiles, weights = queries.value
        best = Leaders(tiles.queries, most)
        for batch in batches:
            for first in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(first, TILE_DOCUMENTS)
                ids, sizes = np.asarray(part.column("id")), np.asarray(part.column("n_terms"))
                term, tf = (np.asarray(part.column(c).flatten()) for c in ("terms", "counts"))
                owner = np.repeat(np.arange(len(ids)), np.asarray(part.column("terms").value_lengths()))
                m = 75 + (25 * sizes[owner] * n) // max(1, length)
                best.add(ids, tiles.scores(len(ids), owner, term, weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * m))))
        yield best.batch()

    leading = found.where("size(terms) > 0").mapInArrow(run, "at bigint, id bigint, score bigint")
    return leading.selectExpr("*", "row_number() over (partition by at order by score desc, id) as rank").where(F.col("rank") <= most)


def ranked_documents(documents: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents of (``id``, ``text``) for every row of (``query``, ``text``).

    Returns ``query``, ``rank`` (from 1), ``id`` and ``score``. Terms are runs of ASCII
    letters and digits and of all characters beyond ASCII, A-Z read as a-z. Terms that few
    documents hold weigh more, and repeats in a document count less and less, the more so
    the longer it is. Scores are whole numbers and exact; documents without a common
    term, or whose common terms weigh nothing, are left out, and equal scores are ranked
    by id.

    Queries pass in blocks of bounded size. For each block, documents are read once and
    reduced to the block's terms. Each task then multiplies dense tiles of queries and
    documents and passes on its own leaders, so a task holds one tile at any table size.

    A null text has no terms, on both sides. Equal query rows are each ranked; documents
    without an id are left out, and repeated documents are ranked each. Empty tables give
    an empty result; other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.where("id is not null").select(F.col("id").cast("bigint").alias("id"), "text")
    kind = queries.schema["query"].dataType.simpleString()
    out = spark.createDataFrame([], f"query {kind}, rank int, id bigint, score bigint")
    for block in query_blocks(queries):
        names = spark.createDataFrame([(i, row.query) for i, row in enumerate(block)], f"at bigint, query {kind}")
        out = out.unionByName(_ranked_block(documents, block, most).join(F.broadcast(names), "at").select("query", "rank", "id", "score"))
    return out


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 rows of the table ``documents`` that match each row of ``benchmark`` best."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    queries = spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id").alias("query"), "text")
    return ranked_documents(documents, queries).select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")

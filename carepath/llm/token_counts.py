"""Token counts by looking up the lengths of text pieces, without moving any piece."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import encoder, runs, vocabulary_file
from .stages import small_batches
from .text import SPACED_WORDS, buffers, words

#: Words whose pieces make up the broadcast table, their greatest length in bytes, and
#: entries of a task's summary while it counts.
FREQUENT, LONGEST, SUMMARY = 1 << 15, 64, 1 << 17


def frequent_words(documents: DataFrame) -> list[str]:
    """The most frequent words of all texts, at most ``FREQUENT`` of them.

    Each task sums up its words and keeps the frequent ones; a word is missed only if
    it makes up less than one in ``SUMMARY`` of a task's words.
    """

    def count(batches):
        names: dict[int, bytes] = {}
        counts: dict[int, int] = {}
        for batch in batches:
            for found in words(batch.column("text"), SPACED_WORDS, fold=False):
                short = np.flatnonzero(found.ends - found.starts <= LONGEST)
                keys, at, n = np.unique(found.hashes[short], return_index=True, return_counts=True)
                for key, i, k in zip(keys.tolist(), short[at].tolist(), n.tolist(), strict=True):
                    if key in counts:
                        counts[key] += k
                    else:
                        counts[key] = k
                        names[key] = found.data[found.starts[i] : found.ends[i]].tobytes()
                if len(counts) > 2 * SUMMARY:
                    least = sorted(counts.values(), reverse=True)[SUMMARY]
                    counts = {key: k - least for key, k in counts.items() if k > least}
                    names = {key: names[key] for key in counts}
        top = sorted(counts, key=counts.get, reverse=True)[:FREQUENT]
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[k].decode("utf-8", "replace") for k in top], pa.string()), pa.array([counts[k] for k in top], pa.int64())],
            names=["word", "n"])

    counted = documents.select("text").transform(small_batches).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counted.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]


class _Lengths(dict):
    """Piece lengths: the shared table first, then what this worker has encoded itself."""

    def __init__(self, shared: dict[str, int], own):
        super().__init__(shared)
        self.shared, self.own = shared, own

    def __missing__(self, piece: str) -> int:
        if len(self) >= len(self.shared) + 8 * SUMMARY:
            self.clear()
            self.update(self.shared)
        self[piece] = n = len(self.own.tokens(piece))
        return n


def token_counts(documents: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """``id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of each row of (``id``, ``text``).

    ``vocabulary`` is the path of a byte-level BPE file; nothing is cut, padded or added.
    A null or empty text has no bytes and no tokens. Other columns are ignored.

    The lengths of the corpus's most frequent pieces are worked out once and
    broadcast, as a table of bounded size. Workers encode other pieces themselves and
    remember them, so no piece is ever shuffled.
    """
    spark = documents.sparkSession
    file = vocabulary_file(spark, vocabulary)
    own = encoder(file.value)
    pieces = {p for word in frequent_words(documents) for form in (word, f" {word}") for p in own.pieces(form)}
    table = spark.sparkContext.broadcast({p: len(own.tokens(p)) for p in pieces})

    def run(batches):
        own = encoder(file.value)
        lengths = _Lengths(table.value, own)
        for batch in batches:
            for part in runs(batch, "text"):
                n = [sum(map(lengths.__getitem__, own.pieces(t))) if t else 0 for t in part.column("text").to_pylist()]
                _, at = buffers(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(at)), pa.array(n, pa.int64()), pa.array([x > limit for x in n], pa.bool_())],
                    names=["id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select(F.col("id").cast("bigint").alias("id"), "text").transform(small_batches).mapInArrow(
        run, "id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of every row of the table ``documents``.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return token_counts(documents, vocabulary).withColumnRenamed("id", "doc_id")

"""Removal of lines that an earlier line repeats, give or take a word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .filters import key_filter, passes
from .stages import small_batches, written
from .text import _BASE, SPACED_WORDS, U64, Words, _powers, list_array, mix, signed, words

#: Shorter lines only count as repeated if they are equal.
LEAST_WORDS = 6


class _Lines:
    """The lines of a slice of texts that have ``least`` words, and hashes of any part of them."""

    def __init__(self, found: Words, least: int = 1):
        breaks = np.flatnonzero(found.data == 10)
        text = found.text_of
        number = np.searchsorted(breaks, found.starts) - np.searchsorted(breaks, found.offsets[text])
        new = np.flatnonzero(np.diff(number, prepend=-1) | np.diff(text, prepend=-1)) if len(text) else np.empty(0, np.int64)
        ends = np.append(new[1:], len(text))[: len(new)]
        enough = ends - new >= least
        self.starts, self.ends = new[enough], ends[enough]
        self.text, self.number = text[self.starts], number[self.starts]
        total = len(found.hashes) + 2
        self.inverse = _powers(pow(_BASE, -1, 2**64), total)
        self.sums = np.concatenate(([U64(0)], np.cumsum(found.hashes * _powers(_BASE, total)[:-2], dtype=np.uint64)))

    def part(self, a: np.ndarray, b: np.ndarray, shift: int | np.ndarray = 0) -> np.ndarray:
        """The sum for words ``a`` to ``b``; ``shift`` moves their places."""
        return (self.sums[b] - self.sums[a]) * self.inverse[a - shift]

    def whole(self) -> np.ndarray:
        return mix(self.part(self.starts, self.ends))

    def halves(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of each line's beginning and end, of about half its words, and their count per line: none under ``least`` words."""
        enough = self.ends - self.starts >= least
        a, b = self.starts[enough], self.ends[enough]
        n = b - a
        sizes = np.stack(((n - 1) // 2, n // 2))
        heads = mix(self.part(np.stack((a, a)), a + sizes) ^ U64(1))
        tails = mix(self.part(b - sizes, np.stack((b, b))) ^ U64(2))
        return np.concatenate((heads, tails)).T.ravel(), 4 * enough

    def variants(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the given lines: every hash with one word left out, that word's place, and the row."""
        n = (self.ends - self.starts)[rows]
        row = np.repeat(rows, n)
        gap = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        a, b = self.starts[row], self.ends[row]
        head = (self.sums[a + gap] - self.sums[a]) * self.inverse[a]
        tail = (self.sums[b] - self.sums[a + gap + 1]) * self.inverse[a + 1]
        return mix(head + tail), gap, row


def _take(batch: pa.RecordBatch, found: Words, rows: np.ndarray) -> pa.Array:
    return batch.column("id").take(pa.array(rows + found.first))


def repeated_lines(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``id`` and ``line`` (from 0) of every line that repeats an earlier one.

    See :func:`remove_repeated_lines`. A line with one word left out is a variant of it.
    Lines of the same length are one word apart if they share the variant with the same
    gap; otherwise the shorter line must equal a variant of the longer one. So equal keys
    imply the distance, and each line only has to know the earliest of its keys' lines.
    Two lines within one word of each other also share a half that the edit leaves
    alone. Only lines with a half that another line has too get variants. Lines of
    under ``least`` words have neither; they are only grouped with their equals.
    """

    def index(batches):
        for batch in batches:
            for found in words(batch.column("text"), SPACED_WORDS):
                lines = _Lines(found)
                keys, counts = lines.halves(least)
                yield pa.RecordBatch.from_arrays(
                    [_take(batch, found, lines.text), pa.array(lines.number), signed(lines.whole()), list_array(signed(keys), counts)],
                    names=["id", "line", "hash", "halves"])

    lines = written(documents.transform(small_batches).mapInArrow(index, "id bigint, line bigint, hash bigint, halves array<bigint>"))
    at = F.struct("id", "line")
    firsts = lines.groupBy("hash").agg(F.min(at).alias("first"), F.count("*").alias("n"), F.first("halves").alias("halves"))
    firsts = written(firsts)
    shared = firsts.select(F.explode(F.array_distinct("halves")).alias("hash")).groupBy("hash").count().where("count > 1")
    filter_bits = documents.sparkSession.sparkContext.broadcast(key_filter(shared))

    def leave_out(batches):
        for batch in batches:
            for found in words(batch.column("text"), SPACED_WORDS):
                lines = _Lines(found, least)
                keys, _ = lines.halves(least)
                rows = np.flatnonzero(passes(filter_bits.value, keys).reshape(-1, 4).any(axis=1))
                whole = lines.whole()
                _, once = np.unique(whole[rows], return_index=True)
                rows = rows[np.sort(once)]
                key, gap, row = lines.variants(rows)
                key, gap, row = np.concatenate((key, whole[rows])), np.concatenate((gap, np.full(len(rows), -1))), np.concatenate((row, rows))
                yield pa.RecordBatch.from_arrays([signed(key), pa.array(gap), signed(whole[row])], names=["key", "gap", "hash"])

    variants = documents.transform(small_batches).mapInArrow(leave_out, "key bigint, gap bigint, hash bigint").distinct()
    variants = written(variants.join(firsts.select("hash", "first"), "hash"))
    earliest = variants.groupBy("key", "gap").agg(F.min("first").alias("least"), F.count("*").alias("n"))
    same_gap = variants.join(earliest.where("gap >= 0 and n > 1").drop("n"), ["key", "gap"]).where("first > least").select("hash")
    whole = variants.where("gap = -1").select("key", F.col("first").alias("other"), F.col("hash").alias("shorter"))
    longer = variants.where("gap >= 0").join(whole, "key")
    near = same_gap.unionByName(longer.select(F.when(F.col("first") > F.col("other"), F.col("hash")).otherwise(F.col("shorter")).alias("hash")))
    near = near.distinct().withColumn("near", F.lit(True))

    classes = firsts.select("hash", "first", "n").join(near, "hash", "left").where("n > 1 or near")
    return lines.select("id", "line", "hash").join(classes, "hash").where(
        F.coalesce("near", F.lit(False)) | (at > F.col("first"))).select("id", "line")


def remove_repeated_lines(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Each document without the lines that an earlier line repeats.

    ``documents`` has ``id`` (unique) and ``text``; other columns are ignored. Lines
    are parted by line feeds, and compare as sequences of words parted by white space,
    with A-Z as a-z. A line goes if an earlier one, in this text or one with a smaller
    id, is equal to it or differs by one word added, dropped or replaced, even if
    that earlier line goes too. Lines of under ``least`` words have to be equal, as a
    word makes much of their meaning. Lines without words stay.
    Returns ``id``, ``text``, ``n_lines`` and ``n_removed``; a null text stays null and
    has no lines.
    """
    documents = documents.select(F.col("id").cast("bigint").alias("id"), "text")
    gone = repeated_lines(documents, least).groupBy("id").agg(F.collect_set("line").alias("gone"))
    return documents.join(gone, "id", "left").select(
        "id", without_lines("text", "gone").alias("text"),
        F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("gone"), F.lit(0)).cast("bigint").alias("n_removed"))


@F.arrow_udf(StringType())
def without_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """The texts without the lines whose numbers, from 0, are listed beside them."""
    out = []
    for text, lines in zip(texts.to_pylist(), gone.to_pylist(), strict=True):
        if text is not None and lines:
            skip = set(lines)
            text = "\n".join([x for i, x in enumerate(text.split("\n")) if i not in skip])
        out.append(text)
    return pa.array(out, pa.string())


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the table ``documents`` without lines that an earlier line repeats."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return remove_repeated_lines(documents).withColumnRenamed("id", "doc_id")

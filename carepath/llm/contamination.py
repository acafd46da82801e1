"""Documents that repeat passages of a benchmark, found by winnowed fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .filters import key_filter, passes
from .stages import small_batches, written
from .text import LETTER_WORDS, U64, Words, grams, list_array, signed, sliding, text_grams, words

#: Words of a passage that counts as a hit, and words of a fingerprint.
PASSAGE, FINGERPRINT = 13, 6


def fingerprints(found: Words, size: int = FINGERPRINT, passage: int = PASSAGE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first words of the runs of ``size`` words that winnowing keeps.

    Of every ``passage - size + 1`` successive runs the smallest hash is kept, so
    two texts that share ``passage`` words in a row share a fingerprint there.
    """
    last, reach = U64(2**64 - 1), passage - size + 1
    hashes, m = grams(found.hashes, size), len(found.hashes) - size + 1
    if m <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    ends = np.repeat(found.bounds[1:], found.counts)[:m]
    hashes = np.where(np.arange(m) + size <= ends, hashes, last)
    edge = np.full(reach - 1, last)
    least = sliding(np.concatenate((edge, hashes, edge)), reach, np.minimum)
    at = np.flatnonzero((sliding(least, reach, np.maximum) == hashes) & (hashes != last))
    return hashes[at], at


def benchmark_tables(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The windows of each item (``item``, ``n``, ``window``), and the hashes to look for."""

    def cut(batches):
        for batch in batches:
            for found in words(batch.column("text"), LETTER_WORDS):
                window, owner, _ = text_grams(found, PASSAGE)
                items = batch.column("item").slice(found.first, len(found.counts)).take(pa.array(owner))
                n = np.minimum(found.counts, PASSAGE)[owner]
                marks, at = fingerprints(found)
                lists = [signed(np.concatenate((window, marks)))]
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([items, pa.nulls(len(at), items.type)]), pa.array(np.concatenate((n, np.zeros(len(at), np.int64)))), *lists],
                    names=["item", "n", "hash"])

    rows = written(benchmark.transform(small_batches).mapInArrow(cut, "item string, n bigint, hash bigint").distinct())
    return rows.where("n > 0").withColumnRenamed("hash", "window"), rows.select("hash")


def _covered(spans: Column) -> Column:
    """Words inside any of the spans (``start``, ``n``)."""
    step = lambda done, span: F.struct(
        (done["words"] + F.greatest(F.lit(0), span["start"] + span["n"] - F.greatest(done["end"], span["start"]))).alias("words"),
        F.greatest(done["end"], span["start"] + span["n"]).alias("end"))
    zero = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("end"))
    return F.aggregate(F.array_sort(spans), zero, step, lambda done: done["words"])


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document repeats benchmark items, and which items.

    ``documents`` has ``id`` and ``text``, ``benchmark`` has ``item`` and ``text``;
    other columns are ignored. Words are runs of ASCII letters, digits and all
    characters beyond ASCII, with A-Z as a-z. A window is 13 successive words of an
    item, or all words of a shorter item. Returns ``id``, ``n_words``, ``n_hit``
    (words inside an occurrence of a window), ``items`` (sorted texts of the ids of
    items with an occurring window) and ``contaminated``: at least a twentieth of
    the words are hit. Null or wordless texts have no words, no hits and are clean.
    An item without an id or words is never found; items that repeat count by id.

    The documents are read once. A filter of fixed size, made from the benchmark's
    fingerprints, finds the places worth a look; the windows around them are then
    joined with the benchmark's. The items of shorter texts, which fingerprints need not
    reach, are looked up at every word.
    """
    benchmark = benchmark.select(F.col("item").cast("string").alias("item"), "text").where("item is not null")
    windows, hashes = benchmark_tables(benchmark)
    short = sorted(r.n for r in windows.where(F.col("n") < PASSAGE).select("n").distinct().collect())
    shared = documents.sparkSession.sparkContext.broadcast(key_filter(hashes))

    def scan(batches):
        bits = shared.value
        for batch in batches:
            for found in words(batch.column("text"), LETTER_WORDS):
                total, ends, parts = len(found.hashes), np.repeat(found.bounds[1:], found.counts), []
                marks, at = fingerprints(found)
                at = at[passes(bits, marks)]
                near = np.unique((at[:, None] - np.arange(PASSAGE - FINGERPRINT + 1)).ravel())
                for n, starts in [(PASSAGE, near[near >= 0]), *((n, np.arange(total)) for n in short)]:
                    starts = starts[starts + n <= total]
                    starts = starts[starts + n <= ends[starts]]
                    if len(starts):
                        window = grams(found.hashes, n)[starts]
                        hit = passes(bits, window)
                        parts.append((starts[hit], np.full(hit.sum(), n), window[hit]))
                start, n, window = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
                owner = np.searchsorted(found.bounds, start, "right") - 1
                order = np.argsort(owner, kind="stable")
                start, n, window, owner = start[order] - found.bounds[owner[order]], n[order], window[order], owner[order]
                spans = pa.StructArray.from_arrays([pa.array(start), pa.array(n), signed(window)], names=["start", "n", "window"])
                counts = np.bincount(owner, minlength=len(found.counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(found.first, len(found.counts)), pa.array(found.counts), list_array(spans, counts)],
                    names=["id", "n_words", "spans"])

    scanned = written(documents.select(F.col("id").cast("bigint").alias("id"), "text").transform(small_batches).mapInArrow(
        scan, "id bigint, n_words bigint, spans array<struct<start bigint, n bigint, window bigint>>"))
    owners = windows.groupBy("window").agg(F.collect_set("item").alias("items"))
    found = scanned.select("id", F.inline("spans")).join(owners, "window").groupBy("id").agg(
        _covered(F.collect_set(F.struct("start", "n"))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return scanned.select("id", "n_words").join(found, "id", "left").select(
        "id", "n_words", hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((hit > 0) & (20 * hit >= F.col("n_words"))).alias("contaminated"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every row of the table ``documents``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id").alias("item"), "text")
    return contamination(documents, benchmark).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")

"""Language identification by the rank order of character n-grams."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .stages import small_batches
from .text import heaviest

#: N-grams in a profile, entries of a task's summary of a language, and of all its summaries before it passes them on.
PROFILE, SUMMARY, HELD = 400, 1 << 16, 1 << 22
UNKNOWN = "und"
_STRETCH = 1 << 18


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_grams(text: str) -> np.ndarray:
    """Runs of one to three letters, with word ends as a character of their own, as numbers."""
    parts = []
    for at in range(0, len(text), _STRETCH):
        codes = np.frombuffer(text[at : at + _STRETCH].lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        codes = np.concatenate(([1], np.where(_letters()[codes], codes, 1), [1]))
        codes = codes[(codes != 1) | (np.concatenate(([0], codes[:-1])) != 1)]
        two, three = codes[:-1] << 21 | codes[1:], codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]
        parts += [codes[codes != 1], two, three[codes[1:-1] != 1]]
        if len(codes) == 1:
            parts = parts[:-3]
    return np.concatenate(parts) if parts else np.empty(0, np.int64)


def language_profiles(documents: DataFrame) -> dict[str, np.ndarray]:
    """The most frequent n-grams of each language, most frequent first, from rows of (``text``, ``lang``).

    All texts with a language count. Only the profiles, each of fixed size, reach the driver.
    """

    def count(batches):
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def summaries():
            for lang, (keys, n) in seen.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(n)], names=["lang", "gram", "n"])
            seen.clear()

        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang)).to_pylist()
                keys, n = np.unique(np.concatenate([letter_grams(t) for t in texts]), return_counts=True)
                if lang in seen:
                    keys, n = np.concatenate((seen[lang][0], keys)), np.concatenate((seen[lang][1], n))
                seen[lang] = heaviest(keys, n, SUMMARY)
            if sum(len(keys) for keys, _ in seen.values()) > HELD:
                yield from summaries()
        yield from summaries()

    counted = documents.where("lang is not null and text is not null").select("lang", "text").transform(small_batches).mapInArrow(
        count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE)
    found: dict[str, list] = {}
    for row in top.collect():
        found.setdefault(row.lang, []).append((row.place, row.gram))
    return {lang: np.array([g for _, g in sorted(rows)]) for lang, rows in sorted(found.items())}


def identify_languages(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``id``, ``lang_pred`` and ``score`` of each row of (``id``, ``text``).

    Profiles come from ``training`` (``text``, ``lang``). A text's own n-grams are put in
    order of frequency; a language's distance is how far, on average, they are out of
    place in its profile, where absent ones count as ``PROFILE`` places. The nearest
    language wins, the first by name on a tie; the score is 1 minus the distance over
    ``PROFILE``. Null texts, texts without letters and a training set without languages
    give ``und`` with score 0. Other columns are ignored; repeated rows stay.
    """
    profiles = language_profiles(training)
    names = list(profiles)
    joined = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
    known, owners = joined(profiles.values()), joined(np.full(len(p), i) for i, p in enumerate(profiles.values()))
    places, order = joined(np.arange(len(p)) for p in profiles.values()), np.argsort(known, kind="stable")
    shared = documents.sparkSession.sparkContext.broadcast((names, known[order], owners[order], places[order]))

    def predict(batches):
        names, known, owners, places = shared.value
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                grams = letter_grams(text) if text and names else ()
                if not len(grams):
                    found.append((UNKNOWN, 0.0))
                    continue
                keys, n = np.unique(grams, return_counts=True)
                keys = keys[np.argsort(-n, kind="stable")[:PROFILE]]
                first = np.searchsorted(known, keys)
                n = np.searchsorted(known, keys, "right") - first
                rank = np.repeat(np.arange(len(keys)), n)
                at = np.arange(len(rank)) + np.repeat(first - np.cumsum(n) + n, n)
                nearer = np.bincount(owners[at], weights=PROFILE - np.abs(places[at] - rank), minlength=len(names))
                far = (PROFILE * len(keys) - nearer) / len(keys)
                found.append((names[int(far.argmin())], float(1 - far.min() / PROFILE)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=["id", "lang_pred", "score"])

    return documents.select(F.col("id").cast("bigint").alias("id"), "text").transform(small_batches).mapInArrow(
        predict, "id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of the table ``documents``; a third of the rows, by id, is held out of training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = lambda c: F.crc32(F.col(c).cast("string")) % 3 == 1
    found = identify_languages(documents.select(F.col("doc_id").alias("id"), "text"), documents.where(~held_out("doc_id")))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score")

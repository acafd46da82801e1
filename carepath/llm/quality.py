"""Quality rules: counts, and how far a text's make-up lies from its language's."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .stages import small_batches
from .text import SPACED_WORDS, U64, _BYTE_VALUES, Words, _hash_ranges, grams, heaviest, mix, words

SYMBOLS = b"#*$%&|<>"
_CLASSES = 12
#: Common words per language, entries of a task's word summary of a language, and of all its summaries before it passes them on.
COMMON_WORDS, SUMMARY, HELD = 64, 1 << 16, 1 << 22
#: Languages that a slice of texts is compared with at a time.
TOGETHER = 200


def _character_class(b: int) -> int:
    """1 white space, 2 symbols, 3 small and 4 capital letters, 5 digits, 6 end marks, 7 other
    ASCII, 8-11 other characters by the length and range of their encoding; 0 goes on with a character."""
    if b == 0x20 or 0x09 <= b <= 0x0D:
        return 1
    if b in SYMBOLS:
        return 2
    if b < 0x80:
        c = chr(b)
        return 3 if c.islower() else 4 if c.isupper() else 5 if c.isdigit() else 6 if c in ".,;:?'\"-()" else 7
    return 0 if b < 0xC0 else 8 if b < 0xCD else 9 if b < 0xE0 else 10 if b < 0xF0 else 11


_CLASS = np.array([_character_class(b) for b in range(256)])


def _class_counts(found: Words) -> np.ndarray:
    n = len(found.counts)
    owner = np.repeat(np.arange(n) * _CLASSES, np.diff(found.offsets))
    return np.bincount(owner + _CLASS[found.data], minlength=n * _CLASSES).reshape(n, _CLASSES)


def language_references(documents: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """For each language: its character classes' shares, its common words' hashes and their shares.

    All of ``documents`` (``text``, ``lang``) counts, but for rows without a language.
    Only the most common words reach the driver, about a kilobyte for each language.
    """

    def count(batches):
        seen: dict[str, list] = {}

        def summaries():
            for lang, (classes, total, keys, n) in seen.items():
                rows = [("class", np.arange(_CLASSES), classes), ("total", np.zeros(1, np.int64), np.array([total])), ("word", keys.view(np.int64), n)]
                for kind, key, value in rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(key), pa.string()), pa.array([kind] * len(key), pa.string()), pa.array(key), pa.array(value)],
                        names=["lang", "kind", "key", "n"])
            seen.clear()

        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                for found in words(texts, SPACED_WORDS, fold=False):
                    own = seen.setdefault(lang, [np.zeros(_CLASSES, np.int64), 0, np.empty(0, np.uint64), np.empty(0, np.int64)])
                    own[0] += np.bincount(_CLASS[found.data], minlength=_CLASSES)
                    own[1] += len(found.hashes)
                    keys, n = np.unique(found.hashes, return_counts=True)
                    own[2:] = heaviest(np.concatenate((own[2], keys)), np.concatenate((own[3], n)), SUMMARY)
            if sum(len(own[2]) for own in seen.values()) > HELD:
                yield from summaries()
        yield from summaries()

    counted = documents.where("lang is not null and text is not null").select("lang", "text").transform(small_batches).mapInArrow(
        count, "lang string, kind string, key bigint, n bigint").groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "key")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON_WORDS)
    found: dict[str, dict[str, dict[int, int]]] = {}
    for row in top.collect():
        found.setdefault(row.lang, {}).setdefault(row.kind, {})[row.key] = row.n
    out = []
    for lang, parts in sorted(found.items()):
        total = parts["total"][0]
        classes = np.array([parts["class"].get(i, 0) for i in range(_CLASSES)], float)[1:]
        common = sorted(parts.get("word", {}).items())
        if total and classes.sum():
            keys = np.array([k for k, _ in common], np.int64).view(np.uint64)
            out.append((lang, classes / classes.sum(), keys, np.array([n for _, n in common]) / total))
    return out


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``p`` from ``q``."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=-1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _repeated_words(found: Words, size: int = 5) -> np.ndarray:
    """Words of each text inside runs of ``size`` words that the text has more than once."""
    n, bounds = len(found.counts), found.bounds
    runs = np.maximum(found.counts - size + 1, 0)
    owner = np.repeat(np.arange(n), runs)
    if not len(owner):
        return np.zeros(n, np.int64)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + bounds[owner]
    key = mix(grams(found.hashes, size)[first] + owner.astype(np.uint64) * U64(0xA0761D6478BD642F))
    order = np.sort(key)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(n, np.int64)
    hit = first[twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key]
    step = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(step, hit, 1)
    np.add.at(step, hit + size, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(step[:-1]) > 0)))
    return covered[bounds[1:]] - covered[bounds[:-1]]


def _repeated_lines(found: Words) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line of it."""
    n, at = len(found.counts), found.offsets
    breaks = np.flatnonzero(found.data == 10)
    starts = np.unique(np.concatenate((at[:-1][np.diff(at) > 0], breaks + 1)))
    starts = starts[starts < len(found.data)]
    if not len(starts):
        return np.zeros(n, np.int64)
    ends = np.append(starts[1:], len(found.data))
    ends = ends - (found.data[ends - 1] == 10)
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(at, starts, "right") - 1
    key = mix(_hash_ranges(found.data, starts, ends, _BYTE_VALUES) + owner.astype(np.uint64) * U64(0xA0761D6478BD642F))
    _, firsts = np.unique(key, return_index=True)
    return np.bincount(owner, minlength=n) - np.bincount(owner[firsts], minlength=n)


def _distances(found: Words, classes: np.ndarray, references) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distance from the nearest language, by character classes and by common words."""
    n = len(found.counts)
    shares = classes[:, 1:] / np.maximum(classes[:, 1:].sum(axis=1, keepdims=True), 1)
    best = (np.full(n, np.inf), np.ones(n), np.ones(n))
    for first in range(0, len(references), TOGETHER):
        some = references[first : first + TOGETHER]
        common = np.unique(np.concatenate([r[2] for r in some]))
        column = np.minimum(np.searchsorted(common, found.hashes), max(len(common) - 1, 0))
        known = common[column] == found.hashes
        counts = np.bincount(found.text_of[known] * len(common) + column[known], minlength=n * len(common)).reshape(n, -1)
        for _, q, keys, freq in some:
            own = counts[:, np.searchsorted(common, keys)] / np.maximum(found.counts[:, None], 1)
            rest = np.clip(1 - own.sum(axis=1, keepdims=True), 0, 1)
            by_class = divergence(shares, q)
            by_word = divergence(np.hstack((own, rest)), np.append(freq, max(0.0, 1 - freq.sum())))
            better = by_class + by_word < best[0]
            best = tuple(np.where(better, new, old) for new, old in zip((by_class + by_word, by_class, by_word), best, strict=True))
    return best[1], best[2]


def quality_report(
    documents: DataFrame, references: DataFrame | None = None, class_limit: float = 0.3, word_limit: float = 0.5, least_words: int = 40
) -> DataFrame:
    """Counts of each text and whether it reads like running text of a known language.

    ``documents`` has ``id``, ``text`` and ``lang``; other columns are ignored. The
    references come from ``references``, or else from the documents themselves.
    Returns ``id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``class_distance``, ``word_distance`` and ``kept``.

    A text fails the base rules with under 10 words, or with over a fifth of its
    words in runs of five that it repeats. Otherwise it fails if its character
    classes or its common words are too far, by Jensen-Shannon distance, from those
    of the nearest language. Histograms of short texts say little, so texts under
    ``least_words`` words are not judged by them. A null text has no words and fails. If
    no row names a language, distances are null and only the base rules decide.
    """
    known = language_references(references if references is not None else documents)
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def report(batches):
        for batch in batches:
            for found in words(batch.column("text"), SPACED_WORDS, fold=False):
                n, classes = len(found.counts), _class_counts(found)
                repeats = _repeated_words(found)
                failed = (found.counts < 10) | (100 * repeats > 20 * found.counts)
                kept, far = ~failed, (None, None)
                if shared.value:
                    far = _distances(found, classes, shared.value)
                    kept &= (found.counts < least_words) | (far[0] <= class_limit) & (far[1] <= word_limit)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(found.first, n)]
                    + [pa.array(x.astype(np.int64)) for x in (found.counts, classes[:, 2:].sum(axis=1), classes[:, 2], _repeated_lines(found), repeats)]
                    + [pa.array(failed)] + [pa.nulls(n, pa.float64()) if x is None else pa.array(x) for x in far] + [pa.array(kept)],
                    names=["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept"])

    return documents.select(F.col("id").cast("bigint").alias("id"), "text").transform(small_batches).mapInArrow(
        report, "id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
        " base_failed boolean, class_distance double, word_distance double, kept boolean")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every row of the table ``documents``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return quality_report(documents.select(F.col("doc_id").alias("id"), "text", "lang")).withColumnRenamed("id", "doc_id")

"""Scores from a language model whose n-gram counts are held in a log-frequency Bloom filter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .filters import passes
from .stages import small_batches, written
from .text import SPACED_WORDS, U64, Words, mix, signed, words

#: Words whose counts are broadcast, and n-grams a task counts before it passes counts on.
FREQUENT, HELD = 1 << 18, 1 << 20
#: Training tokens for each part of the filter, and bytes of text that ask for counts together.
PART_TOKENS, BLOCK_BYTES = 1 << 21, 1 << 24
#: Probes per level of the filter, and bits for each probe.
PROBES, PROBE_BITS = 2, 12
#: The token that ends each text.
END = U64(0x1F0E5A3C9B7D2468)
#: The lowest byte of a name: a pair has the level of its first word's count there, a word has this.
_LOW = U64(255)


def _tokens(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where texts begin."""
    ends = found.bounds[1:] + np.arange(len(found.counts))
    out = np.empty(len(found.hashes) + len(ends), np.uint64)
    inner = np.ones(len(out), bool)
    inner[ends] = False
    out[inner], out[ends] = found.hashes, END
    return out, np.concatenate(([0], ends + 1))


def _lookup(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``hashes`` among the sorted keys, and whether they are there."""
    if not len(keys):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return at, keys[at] == hashes


def word_counts(texts: DataFrame) -> DataFrame:
    """``hash`` and ``n`` of every word of all texts, ends included."""

    def count(batches):
        keys, n = np.empty(0, np.uint64), np.empty(0, np.int64)
        rows = lambda: pa.RecordBatch.from_arrays([signed(keys), pa.array(n)], names=["hash", "n"])
        for batch in batches:
            new = [np.unique(_tokens(found)[0], return_counts=True) for found in words(batch.column("text"), SPACED_WORDS)]
            keys, at = np.unique(np.concatenate([keys, *(k for k, _ in new)]), return_inverse=True)
            n = np.bincount(at, weights=np.concatenate([n, *(c for _, c in new)]), minlength=len(keys)).astype(np.int64)
            if len(keys) > HELD:
                yield rows()
                keys, n = keys[:0], n[:0]
        yield rows()

    return texts.select("text").transform(small_batches).mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _packed(numbers: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, which compresses well if they are sorted or small."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T).tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T).view(kind).ravel()


def _word_names(tokens: np.ndarray) -> np.ndarray:
    return tokens | _LOW


def _pair_names(tokens: np.ndarray, at: np.ndarray, keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of each token's pair with the one before it, and the tokens' counts, 0 if not frequent.

    Texts open with the end of another.
    """
    place, there = _lookup(keys, tokens)
    c = np.where(there, n[place], 0) if len(n) else np.zeros(len(tokens), np.int64)
    before = np.concatenate(([END], tokens[:-1]))
    before[at[:-1]] = END
    level = np.frexp(_shifted(c, at))[1].astype(np.uint64)
    return mix(before * U64(0x9E3779B97F4A7C15) + tokens) & ~_LOW | level, c


def _shifted(c: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each token the count of the one before it, or of an end."""
    before = np.concatenate(([0], c[:-1]))
    before[at[:-1]] = c[at[1:] - 1]
    return before


def _summed(names: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([np.empty(0, np.uint64), *names]), return_inverse=True)
    return keys, np.bincount(at, weights=np.concatenate([np.empty(0), *n]), minlength=len(keys)).astype(np.int64)


def _dealt(names: np.ndarray, parts: int, n: np.ndarray | None = None, block: int | None = None) -> pa.RecordBatch:
    """Sorted names, and their counts or the block that asks for them, in a row for each part of the filter."""
    part = ((names >> U64(40)) * U64(parts) >> U64(24)).astype(np.int64)
    at = np.searchsorted(part, np.arange(parts + 1))
    full = np.flatnonzero(np.diff(at))
    cut = lambda x: pa.array([None if x is None else _packed(x[at[i] : at[i + 1]]) for i in full], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array([block] * len(full), pa.int64()), cut(names), cut(n)], names=["part", "block", "names", "n"])


_DEALT = "part int, block bigint, names binary, n binary"


def ngram_counts(texts: DataFrame, counts: DataFrame, frequent, parts: int) -> DataFrame:
    """Counts of all words and of all pairs of successive words, dealt to the filter's parts."""

    def count_pairs(batches):
        keys, n = np.empty(0, np.uint64), np.empty(0, np.int64)
        new, size = [], 0
        for batch in batches:
            for found in words(batch.column("text"), SPACED_WORDS):
                new.append(np.unique(_pair_names(*_tokens(found), *frequent.value)[0], return_counts=True))
                size += len(new[-1][0])
                if size > HELD:
                    keys, n = _summed([keys, *(k for k, _ in new)], [n, *(c for _, c in new)])
                    new, size = [], 0
                    if len(keys) > 2 * HELD:
                        yield _dealt(keys, parts, n)
                        keys, n = keys[:0], n[:0]
        keys, n = _summed([keys, *(k for k, _ in new)], [n, *(c for _, c in new)])
        yield _dealt(keys, parts, n)

    def count_words(batches):
        for batch in batches:
            keys, n = _summed([_word_names(np.asarray(batch.column("hash")).view(np.uint64))], [np.asarray(batch.column("n"))])
            yield _dealt(keys, parts, n)

    pairs = texts.select("text").transform(small_batches).mapInArrow(count_pairs, _DEALT)
    return pairs.unionByName(counts.select("hash", "n").mapInArrow(count_words, _DEALT))


def _level_keys(pairs: np.ndarray, level: int) -> list[np.ndarray]:
    return [mix(pairs + U64((level * PROBES + i + 1) << 32)) for i in range(PROBES)]


def log_frequency_filter(pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Bits for every pair's levels 1 up to that of its count, which doubles from level to level."""
    levels = np.frexp(n)[1]
    size = 1 << max(6, int(levels.sum() * PROBES * PROBE_BITS).bit_length())
    bits = np.zeros(size, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for key in _level_keys(pairs[levels >= level], level):
            bits[key & U64(size - 1)] = True
    return np.packbits(bits, bitorder="little").view(np.int64)


def quantised_levels(bits: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Levels read back from the filter: probe level after level until one is missing."""
    levels, left = np.zeros(len(pairs), np.int64), np.arange(len(pairs))
    for level in range(1, 64):
        left = left[np.logical_and.reduce([passes(bits, key) for key in _level_keys(pairs[left], level)])]
        if not len(left):
            break
        levels[left] = level
    return levels


def _answers(batches):
    """Build a part of the filter from all its counts, then look up what blocks ask for.

    A row without a block has the part's pairs and their occurrences by their first word's level.
    """
    names, n, asked, part = [], [], [], 0
    for batch in batches:
        for row in batch.to_pylist():
            part = row["part"]
            if row["block"] is None:
                names.append(_unpacked(row["names"], np.uint64))
                n.append(_unpacked(row["n"], np.int64))
            else:
                asked.append((part, row["block"], row["names"]))
    keys, n = _summed(names, n)
    del names
    word = keys & _LOW == _LOW
    known, counts, pairs, n = keys[word], n[word], keys[~word], n[~word]
    bits, level = log_frequency_filter(pairs, n), (pairs & _LOW).astype(np.int64)
    sums = np.concatenate((np.bincount(level, minlength=64), np.bincount(level, weights=n, minlength=64).astype(np.int64)))
    row = lambda part, block, found: pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([block], pa.int64()), pa.array([_packed(found)], pa.binary())], names=["part", "block", "found"])
    yield row(part, None, sums)
    for part, block, data in asked:
        names = _unpacked(data, np.uint64)
        word = names & _LOW == _LOW
        found = np.zeros(len(names), np.int64)
        found[~word] = quantised_levels(bits, names[~word])
        place, there = _lookup(known, names[word])
        found[word] = np.where(there, counts[place], 0) if len(counts) else 0
        yield row(part, block, found)


def _blocks(batches):
    """Rows of (``id``, ``text``), packed together up to ``BLOCK_BYTES``."""

    def packed():
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for batch in held:
                out.write_batch(batch)
        return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["rows"])

    held = []
    for batch in batches:
        if held and sum(x.nbytes for x in held) + batch.nbytes > BLOCK_BYTES:
            yield packed()
            held = []
        if batch.num_rows:
            held.append(batch)
    if held:
        yield packed()


def _block_names(rows: bytes, keys: np.ndarray, n: np.ndarray) -> tuple[list, np.ndarray]:
    """Of a block's texts: ids, beginnings, frequent words' counts, other words' names, different pairs and
    each token's place among them. Also all names whose counts the block needs."""
    texts, needed = [], []
    for batch in pa.ipc.open_stream(rows):
        for found in words(batch.column("text"), SPACED_WORDS):
            tokens, at = _tokens(found)
            pairs, c = _pair_names(tokens, at, keys, n)
            pairs, back = np.unique(pairs, return_inverse=True)
            rare = _word_names(tokens[c == 0])
            texts.append((batch.column("id").slice(found.first, len(found.counts)), at, c, rare, pairs, back))
            needed += [pairs, rare]
    return texts, np.unique(np.concatenate(needed))


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of each whole text of (``id``, ``text``), learned from ``training``'s texts.

    Tokens are the words, parted by white space with A-Z as a-z, and one end per text.
    Returns ``id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (words alone, with one added to each count) and ``score``. A null or
    empty text is just its end. Repeated rows are scored alike; without training texts
    every token is unseen. Other columns are ignored.

    The model takes each word from the one before it. Every pair of words in the training
    texts counts, and is smoothed with the word's own share. The smoothing weighs more
    the more different words follow words as frequent as the first one. Counts of pairs
    are read from a log-frequency Bloom filter and rounded down to a power of two, so the
    probabilities of all words after a given one add up to between a half and 1, but for
    the few pairs that the filter reports too high. It grows with the number of pairs, so it
    is cut into parts of bounded size; blocks of texts ask each part for the counts they need.
    """
    context = documents.sparkSession.sparkContext
    counts = written(word_counts(training))
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "hash").limit(FREQUENT).toArrow()
    keys, n = np.asarray(top.column("hash")).view(np.uint64), np.asarray(top.column("n")).astype(np.int64)
    order = np.argsort(keys)
    frequent = context.broadcast((keys[order], n[order]))
    parts = total // PART_TOKENS + 1

    def ask(batches):
        for batch in batches:
            for block, rows in zip(batch.column("block").to_pylist(), batch.column("rows"), strict=True):
                yield _dealt(_block_names(rows.as_buffer(), *frequent.value)[1], parts, block=block)

    blocks = documents.select(F.col("id").cast("bigint").alias("id"), "text").transform(small_batches).mapInArrow(_blocks, "rows binary")
    blocks = written(blocks.withColumn("block", F.monotonically_increasing_id()))
    asked = ngram_counts(training, counts, frequent, parts).unionByName(blocks.mapInArrow(ask, _DEALT))
    answers = written(asked.repartitionById(parts, F.col("part")).mapInArrow(_answers, "part int, block bigint, found binary"))
    sums = sum((_unpacked(row.found, np.int64) for row in answers.where("block is null").toLocalIterator()), np.zeros(128, np.int64))
    # different pairs for each occurrence, by the level of the first word's count
    variety = np.where(sums[64:] > 0, sums[:64] / np.maximum(sums[64:], 1), 1.0)

    def score(batches):
        keys, n = frequent.value
        for batch in batches:
            for rows, parts_found in zip(batch.column("rows"), batch.column("answers").to_pylist(), strict=True):
                texts, names = _block_names(rows.as_buffer(), keys, n)
                found = np.concatenate([_unpacked(x["found"], np.int64) for x in parts_found])
                for ids, at, c, rare, pairs, back in texts:
                    c[c == 0] = found[np.searchsorted(names, rare)]
                    before = _shifted(c, at)
                    level = found[np.searchsorted(names, pairs)]
                    pair = np.where(level > 0, 2.0 ** (level - 1), 0.0)[back]
                    alone = (c + 1) / (total + types + 1)
                    share = np.where(before > 0, np.minimum(pair / np.maximum(before, 1), 1), alone)
                    weight = variety[(pairs & _LOW).astype(np.int64)][back]
                    sums = lambda x: pa.array(np.add.reduceat(x, at[:-1]))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(np.diff(at)), sums((c > 0).astype(np.int64)), pa.array(np.full(len(ids), total)),
                         sums(np.log10(alone)), sums(np.log10((share + weight * alone) / (1 + weight)))],
                        names=["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = answers.where("block is not null").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "found"))).alias("answers"))
    return blocks.join(answers, "block").select("rows", "answers").mapInArrow(
        score, "id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every row of the table ``documents``; a seventh of the rows, by id, is held out of training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = lambda c: F.crc32(F.col(c).cast("string")) % 7 == 2
    found = score_texts(documents.select(F.col("doc_id").alias("id"), "text"), documents.where(~held_out("doc_id")))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

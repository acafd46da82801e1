"""Byte-pair encoding and decoding with a public tokenizer's vocabulary."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .stages import release_memory, small_batches

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r" ?{letter}+| ?{number}+|'(?:[stmd]|re|ve|ll)| ?[^{space}{letters}{numbers}]+|[{space}]+(?![^{space}])|[{space}]+"
_PIECES = regex.compile(SPLIT.format(letter=r"\p{L}", letters=r"\p{L}", number=r"\p{N}", numbers=r"\p{N}", space=r"\s")).findall
#: The same for texts of Latin letters and ASCII alone, which needs no character properties.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_LATIN_PIECES = re.compile(SPLIT.format(letter=f"[{_LETTERS}]", letters=_LETTERS, number="[0-9]", numbers="0-9", space=r"\t-\r ")).findall
_BEYOND_LATIN = re.compile(f"[^\0-\x7f{_LETTERS}]").search
#: Pieces whose ids a worker remembers; beyond it, the worker starts anew.
CACHED_PIECES = 100_000
BATCH_BYTES = 1 << 20


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairEncoder(dict):
    """Places of text pieces in a pool of ids; a new piece is encoded and remembered."""

    def __init__(self, description: bytes):
        super().__init__()
        read = json.loads(description)
        model, letters = read["model"], _byte_letters()
        if model["type"] != "BPE" or (read.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or read.get("normalizer"):
            raise ValueError("a byte-level BPE vocabulary without a normalizer is needed")
        self.description, ids = description, model["vocab"]
        self.special = {x["content"]: x["id"] for x in read["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        strings = {i: bytes(letters[c] for c in s) for s, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.bytes_of = np.frombuffer(b"".join(strings.get(i, b"") for i in range(max(strings) + 1)), np.uint8)
        self.sizes = np.array([len(strings.get(i, b"")) for i in range(max(strings) + 1)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left, self.right, self.made = ([ids[f(p)] for p in pairs] for f in (lambda p: p[0], lambda p: p[1], "".join))
        self.ranks = {(a << 32) | b: rank for rank, (a, b) in enumerate(zip(self.left, self.right, strict=True))}
        self.bytes = [ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.splitter = None
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.pool, self.counts = array("i"), array("i")

    def split(self, text: str) -> list[str]:
        """The pieces that merges stay within."""
        if not _BEYOND_LATIN(text):
            return _LATIN_PIECES(text)
        if not any(unicodedata.category(c) == "Cn" for c in set(text)):
            return _PIECES(text)
        if self.splitter is None:  # characters new to Python: the library's own classes decide
            from tokenizers import Tokenizer

            self.splitter = Tokenizer.from_str(self.description.decode()).pre_tokenizer
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def pieces(self, text: str) -> list[str]:
        """The text's pieces; strings of special tokens come as pieces of their own."""
        if not any(s in text for s in self.special):
            return self.split(text)
        return [p for x in self.cut.split(text) if x for p in ([x] if x in self.special else self.split(x))]

    def tokens(self, piece: str) -> list[int]:
        return [self.special[piece]] if piece in self.special else self.merge(piece.encode())

    def __missing__(self, piece: str) -> int:
        self[piece] = place = len(self.counts)
        found = self.tokens(piece)
        self.pool.extend(found)
        self.counts.append(len(found))
        return place

    def merge(self, piece: bytes) -> list[int]:
        """Merge the pair of least rank, leftmost first, until none is left.

        Symbols form a doubly linked list. The queue may hold pairs that a
        neighbour's merge has changed since; those are skipped when they come up.
        """
        left, right, made, rank_of = self.left, self.right, self.made, self.ranks.get
        ids = [self.bytes[b] for b in piece]
        n = len(ids)
        queue = [(r << 32) | i for i in range(n - 1) if (r := rank_of((ids[i] << 32) | ids[i + 1])) is not None]
        if not queue:
            return ids
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            top = heappop(queue)
            i, rank = top & 0xFFFFFFFF, top >> 32
            if ids[i] != left[rank] or (j := after[i]) >= n or ids[j] != right[rank]:
                continue
            whole = ids[i] = made[rank]
            ids[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank_of((whole << 32) | ids[k])) is not None:
                    heappush(queue, (r << 32) | i)
            if (h := before[i]) >= 0 and (r := rank_of((ids[h] << 32) | whole)) is not None:
                heappush(queue, (r << 32) | h)
        return [x for x in ids if x >= 0]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text; null and empty texts have none."""
        if len(self) > CACHED_PIECES:
            self.forget()
        pieces = [self.pieces(t) if t else [] for t in texts]
        at = np.fromiter(map(self.__getitem__, chain.from_iterable(pieces)), np.int64)
        counts, pool = np.array(self.counts, np.int64), np.array(self.pool, np.int32)
        sizes = counts[at] if len(at) else at
        ids = pool[_ranges((np.cumsum(counts) - counts)[at] if len(at) else at, sizes)]
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum([0, *map(len, pieces)])]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids, pa.int32()))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The ids' strings in a row; bytes that are not UTF-8 become replacement characters."""
        ids = np.asarray(tokens.flatten()).astype(np.int64)
        if len(ids) and ids.min() < 0:
            raise ValueError("token ids cannot be negative")
        sizes = self.sizes[ids]
        data = self.bytes_of[_ranges(self.starts[ids], sizes)]
        lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(lengths)))]
        texts = pa.StringArray.from_buffers(len(tokens), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            whole = data.tobytes()
            texts = pa.array([whole[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())
        return texts


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@lru_cache(maxsize=2)
def encoder(description: bytes) -> BytePairEncoder:
    """One encoder per worker process and vocabulary."""
    return BytePairEncoder(description)


def vocabulary_file(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file's content, read once and sent to the workers."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def runs(batch: pa.RecordBatch, column: str):
    """The batch in parts of a few megabytes, or of one longer row."""
    first = size = 0
    lengths = pc.list_value_length(batch.column(column)) if pa.types.is_list(batch.column(column).type) else pc.binary_length(batch.column(column))
    for i, n in enumerate(lengths.to_pylist()):
        if i > first and size + (n or 0) > BATCH_BYTES:
            yield batch.slice(first, i - first)
            first, size = i, 0
        size += n or 0
    if batch.num_rows > first:
        yield batch.slice(first)


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``id`` and ``tokens``, the ids of each whole text, for rows of (``id``, ``text``).

    ``vocabulary`` is the path of a byte-level BPE file. Strings of special tokens
    inside a text become those tokens; none are added at its ends. A null or
    empty text has no tokens. Other columns are ignored; repeated rows stay.
    """
    shared = vocabulary_file(documents.sparkSession, vocabulary)

    def run(batches):
        own = encoder(shared.value)
        for batch in batches:
            for part in runs(batch, "text"):
                tokens = own.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("id"), tokens], names=["id", "tokens"])

    return documents.select(F.col("id").cast("bigint").alias("id"), "text").transform(small_batches).mapInArrow(run, "id bigint, tokens array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of (``id``, ``tokens``) with ``text``, the tokens' strings in a row.

    Bytes that are not UTF-8 become replacement characters; null tokens give an
    empty text, and an id outside the vocabulary is an error.
    """
    shared = vocabulary_file(encoded.sparkSession, vocabulary)

    def run(batches):
        own = encoder(shared.value)
        for batch in batches:
            for part in runs(batch, "tokens"):
                texts = own.decode(part.column("tokens"))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("tokens"), texts], names=["id", "tokens", "text"])

    return encoded.select("id", "tokens").transform(small_batches).mapInArrow(run, "id bigint, tokens array<int>, text string")


def encode_and_decode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``id``, ``tokens`` and ``text``, what the tokens decode to, for rows of (``id``, ``text``).

    The same as ``decode`` of ``encode``, in one step, so that a worker holds the
    vocabulary once.
    """
    shared = vocabulary_file(documents.sparkSession, vocabulary)

    def run(batches):
        release_memory()
        own = encoder(shared.value)
        for batch in batches:
            for part in runs(batch, "text"):
                tokens = own.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("id"), tokens, own.decode(tokens)], names=["id", "tokens", "text"])

    return documents.select(F.col("id").cast("bigint").alias("id"), "text").transform(small_batches).mapInArrow(run, "id bigint, tokens array<int>, text string")


def round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every row of the table ``documents``, as digests of ids and text.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    both = encode_and_decode(documents, vocabulary)
    return both.select(
        F.col("id").alias("doc_id"), F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))

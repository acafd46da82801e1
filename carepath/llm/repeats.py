"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .filters import key_filter, passes
from .stages import small_batches, written
from .text import _BYTE_VALUES, _INVERSE_POWERS, _POWERS, U64, buffers, list_array, mix, signed, sliding

#: Bytes of a string that may not occur twice, and of the short runs that anchor it.
LENGTH, ANCHOR = 400, 48
#: Window hashes that one task compares at a time, and surroundings of an anchor per part.
GROUP_WINDOWS, GROUP_KINDS = 1 << 21, 1 << 13
FILTER_BITS = 1 << 27
_PLACE = U64((1 << 20) - 1)


class _Segments:
    """Runs of successive windows that share an anchor, within one piece of a column's bytes.

    A window is a string of ``length`` bytes inside one text. Its anchor is the run of
    bytes with the smallest hash in it, so equal windows have the same anchor at the same
    distance, wherever they are.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, at: int, piece: int, length: int):
        part = data[at : at + piece + length - 1]
        self.at, self.length = at, length
        self.sums = np.concatenate(([U64(0)], np.cumsum(_BYTE_VALUES[part] * _POWERS[: len(part)], dtype=np.uint64)))
        n = max(0, len(part) - length + 1)
        runs = mix(self.hash(np.arange(len(part) - ANCHOR + 1), ANCHOR)) if n else np.empty(0, np.uint64)
        place = np.arange(len(runs), dtype=np.uint64)
        anchor = (sliding((runs & ~_PLACE) | place, length - ANCHOR + 1, np.minimum) & _PLACE).astype(np.int64) if n else np.empty(0, np.int64)
        inside = np.arange(at, at + n) + length <= ends[at : at + n]
        anchor[~inside] = -1
        new = np.flatnonzero(np.diff(anchor, prepend=-2))
        last = np.append(new[1:], n)[: len(new)]
        keep = anchor[new] >= 0 if n else np.empty(0, bool)
        self.starts, self.sizes = new[keep], (last - new)[keep]
        self.keys, self.leads = runs[anchor[self.starts]], anchor[self.starts] - self.starts
        self.contexts = mix(self.hash(self.starts, self.sizes + length - 1) + self.sizes.astype(np.uint64))

    def hash(self, starts: np.ndarray, sizes) -> np.ndarray:
        return (self.sums[starts + sizes] - self.sums[starts]) * _INVERSE_POWERS[starts]

    def windows(self, rows: np.ndarray) -> np.ndarray:
        """Hashes of all windows of the given segments."""
        sizes = self.sizes[rows]
        at = np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return mix(self.hash(at, self.length))


def _pieces(texts: pa.Array, length: int):
    data, offsets = buffers(texts)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    piece = len(_POWERS) - length
    for at in range(0, len(data), piece):
        found = _Segments(data, ends, at, piece, length)
        yield found, np.searchsorted(offsets, found.starts + at, "right") - 1, offsets


def _repeated(table: pa.Table) -> pa.Table:
    """The windows that occur twice among the table's, as ranges within their segments."""
    lists = table.column("windows").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = np.asarray(lists.flatten())
    order = np.sort(values)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    hit = np.zeros(len(values) + 1, bool)
    if len(twice):
        hit[:-1] = twice[np.minimum(np.searchsorted(twice, values), len(twice) - 1)] == values
    begins = np.cumsum(sizes) - sizes
    opens = hit.copy()
    opens[1:] &= ~hit[:-1]
    opens[begins[sizes > 0]] = hit[begins[sizes > 0]]
    first = np.flatnonzero(opens)
    stops = np.unique(np.concatenate((np.flatnonzero(~hit), begins)))
    last = stops[np.searchsorted(stops, first, "right")] if len(first) else first
    row = np.searchsorted(begins, first, "right") - 1
    skip = np.asarray(table.column("skip"))[row] - begins[row]
    return pa.table({"context": table.column("context").take(pa.array(row)), "low": pa.array(first + skip), "high": pa.array(last + skip)})


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id`` and ``spans``, the byte ranges to cut, of the texts that have any.

    Segments with an anchor of their own cannot repeat. Where a whole segment occurs
    twice, with all bytes that its windows reach, all of its windows repeat. Only anchors in
    differing surroundings, as at the edges of a copied passage, need their windows
    compared one by one; those go to tasks by anchor, and an anchor with very many
    surroundings is split by the windows' place.
    """

    def outline(batches):
        for batch in batches:
            for found, text, offsets in _pieces(batch.column("text"), length):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text)), pa.array(found.starts + found.at - offsets[text]), pa.array(found.sizes),
                     signed(found.keys), signed(found.contexts)], names=["id", "start", "size", "key", "context"])

    small = documents.transform(small_batches)
    segments = written(small.mapInArrow(outline, "id bigint, start bigint, size bigint, key bigint, context bigint"))
    mixed = segments.groupBy("key").agg(F.min("context").alias("one"), F.max("context").alias("other"), F.count("*").alias("n"), F.sum("size").alias("windows"))
    mixed = written(mixed.where("one <> other").select("key", "n", "windows"))
    twice = written(segments.groupBy("context").agg(F.count("*").alias("n")).where("n > 1").select("context"))
    bits = documents.sparkSession.sparkContext.broadcast(key_filter(mixed.select(F.col("key").alias("hash")), FILTER_BITS))

    def compare(batches):
        for batch in batches:
            for found, _, _ in _pieces(batch.column("text"), length):
                rows = np.flatnonzero(passes(bits.value, found.keys))
                rows = rows[np.unique(found.contexts[rows], return_index=True)[1]]
                yield pa.RecordBatch.from_arrays(
                    [signed(found.keys[rows]), signed(found.contexts[rows]), pa.array(found.leads[rows]), list_array(signed(found.windows(rows)), found.sizes[rows])],
                    names=["key", "context", "lead", "windows"])

    groups = int((mixed.agg(F.sum("windows")).first()[0] or 0) // GROUP_WINDOWS + 1)
    rows = small.mapInArrow(compare, "key bigint, context bigint, lead bigint, windows array<bigint>")
    crowded = written(mixed.where(F.col("n") > GROUP_KINDS).select("key", "n"))
    rows = rows.join(crowded, "key", "left")
    # equal windows lie at the same distance from their anchor, so an anchor's windows can be split by distance
    reach = length - ANCHOR + 1
    rows = rows.withColumn("parts", F.least(F.lit(reach), F.ceil(F.coalesce("n", F.lit(1)) / GROUP_KINDS)).cast("int"))
    rows = rows.withColumn("width", F.ceil(F.lit(reach) / F.col("parts"))).withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    rows = rows.withColumn("skip", F.expr("greatest(0, lead - (part + 1) * width + 1)")).withColumn(
        "count", F.expr("least(size(windows), lead - part * width + 1) - skip")).where("count > 0")
    rows = rows.withColumn("group", F.pmod(F.xxhash64("key", "part"), F.lit(groups)).cast("int")).withColumn(
        "windows", F.expr("slice(windows, cast(skip + 1 as int), cast(count as int))"))
    ranges = rows.select("group", "context", "skip", "windows").groupBy("group").applyInArrow(_repeated, "context bigint, low bigint, high bigint")
    whole = segments.join(twice, "context").select(
        "id", F.col("start").alias("low"), (F.col("start") + F.col("size") - 1 + length).alias("high"))
    part = segments.join(written(ranges.distinct()), "context").select(
        "id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") - 1 + length).alias("high"))
    return whole.unionByName(part).groupBy("id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for low, high in sorted((s["low"], s["high"]) for s in spans):
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(high, out[-1][1])
        else:
            out.append((low, high))
    return out


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each text without the bytes of any ``length``-byte string that also starts elsewhere.

    ``documents`` has ``id`` (unique) and ``text``; other columns are ignored. Texts are
    taken as UTF-8. A string counts wherever else it starts, in the same text too, and
    strings may overlap; none crosses from one text to the next. All occurrences go.
    Returns ``id``, ``n_bytes``, ``spans`` (the removed ranges, in order) and ``kept`` (what
    is left, as bytes, since a cut may part a character). A null text is empty.
    """
    documents = documents.select(F.col("id").cast("bigint").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = documents.join(repeated_spans(documents, length), "id", "left")

    def cut(batches):
        for batch in batches:
            spans = [_merged(s or []) for s in batch.column("spans").to_pylist()]
            data, at = buffers(batch.column("text"))
            kept = []
            for i, out in enumerate(spans):
                text, edges = data[at[i] : at[i + 1]].tobytes(), [0, *(x for s in out for x in s), None]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if out else text)
            kind = pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))
            ranges = pa.array([[{"low": a, "high": b} for a, b in s] for s in spans], kind)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(at)), ranges, pa.array(kept, pa.binary())], names=["id", "n_bytes", "spans", "kept"])

    return rows.transform(small_batches).mapInArrow(cut, "id bigint, n_bytes bigint, spans array<struct<low bigint, high bigint>>, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every row of the table ``documents`` without strings of 400 bytes that occur twice."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["high"] - s["low"])
    return remove_repeats(documents).select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))

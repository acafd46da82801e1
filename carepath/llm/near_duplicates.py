"""Near-duplicate documents by similarity sketches of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .filters import key_filter, passes
from .stages import small_batches, written
from .text import U64, SPACED_WORDS, list_array, mix, signed, text_grams, words

#: Bins of a sketch, and how many of them make a band. Documents at similarity
#: 0.75 share at least one of the 24 bands with probability 0.9999.
BINS, BAND = 96, 4
#: Shingles of a bucket's rows that one task compares, and what each row adds to its own.
BLOCK_SHINGLES, ROW_SHINGLES = 1 << 20, 256
_LOW48 = U64(2**48 - 1)


def sketches(shingles: np.ndarray, owner: np.ndarray, n: int, bins: int = BINS) -> np.ndarray:
    """A sketch of ``bins`` 16-bit values for each of ``n`` sets of hashes.

    In round ``i`` every element lands in one bin with the value ``i`` plus a
    random fraction; a bin keeps its smallest value. Later rounds only matter for
    sets with bins still empty. From round ``bins`` on, round ``i`` sends all
    elements to bin ``i - bins``, so after twice ``bins`` rounds every bin is full.
    Two sets agree in a bin with a probability equal to their similarity.
    """
    full = np.full(n * bins, U64(2**64 - 1), np.uint64)
    empty = full[0] if n else None
    base = owner.astype(np.int64) * bins
    for i in range(2 * bins):
        if not len(shingles):
            break
        value = mix(shingles + U64((0x9E3779B97F4A7C15 * (i + 1)) % 2**64))
        bin_of = (value >> U64(48)).astype(np.int64) % bins if i < bins else i - bins
        np.minimum.at(full, base + bin_of, (value & _LOW48) | U64(i << 48))
        open_sets = (full.reshape(n, bins) == empty).any(axis=1)
        if not open_sets.all():
            keep = open_sets[owner]
            if not keep.all():
                shingles, owner, base = shingles[keep], owner[keep], base[keep]
    return mix(full).astype(np.uint16).reshape(n, bins)


def _distinct(shingles: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each set's distinct hashes; ``owner`` comes in order."""
    at = np.searchsorted(owner, np.arange(n + 1))
    parts = [np.unique(shingles[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    counts = np.array([len(p) for p in parts], np.int64)
    return (np.concatenate(parts) if parts else shingles), counts


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for found in words(batch.column("text"), SPACED_WORDS):
            n = len(found.counts)
            shingles, owner, _ = text_grams(found, size)
            values, counts = _distinct(shingles, owner, n)
            yield batch.column("id").slice(found.first, n), values, counts


def signatures(documents: DataFrame, size: int = 5) -> DataFrame:
    """``id``, ``n_shingles``, ``set_hash`` and ``bands`` of each row of (``id``, ``text``)."""

    def sketch(batches):
        for ids, values, counts in _sets(batches, size):
            n = len(counts)
            owner = np.repeat(np.arange(n), counts)
            bands = sketches(values, owner, n).view(np.uint64)
            total = np.concatenate(([U64(0)], np.cumsum(mix(values ^ U64(0x5851F42D4C957F2D)), dtype=np.uint64)))
            at = np.concatenate(([0], np.cumsum(counts)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(counts), signed(total[at[1:]] - total[at[:-1]]), list_array(signed(bands.ravel()), np.full(n, BINS // BAND))],
                names=["id", "n_shingles", "set_hash", "bands"],
            )

    return documents.transform(small_batches).mapInArrow(sketch, "id bigint, n_shingles bigint, set_hash bigint, bands array<bigint>")


def shingle_sets(documents: DataFrame, needed: DataFrame, size: int = 5) -> DataFrame:
    """``id`` and ``shingles``, the distinct hashes, of the rows of (``id``, ``text``) whose id is needed.

    A filter of fixed size picks the rows, so no text is moved; a few others may pass too.
    """
    bits = documents.sparkSession.sparkContext.broadcast(key_filter(needed.select(F.col("id").alias("hash"))))

    def chosen(batches):
        for batch in batches:
            ids = np.asarray(batch.column("id").fill_null(0)).astype(np.int64).view(np.uint64)
            yield batch.filter(pa.array(passes(bits.value, ids)))

    def full(batches):
        for ids, values, counts in _sets(chosen(batches), size):
            yield pa.RecordBatch.from_arrays([ids, list_array(signed(values), counts)], names=["id", "shingles"])

    return documents.transform(small_batches).mapInArrow(full, "id bigint, shingles array<bigint>")


def _confirmed(pairs: DataFrame, documents: DataFrame, percent: int, size: int) -> DataFrame:
    """Of the pairs (``a``, ``b``), those whose full sets are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = written(shingle_sets(documents, needed, size))
    sides = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    both = F.size(F.array_intersect("x", "y"))
    return sides.select("a", "b", F.size("x").alias("nx"), F.size("y").alias("ny"), both.alias("both")).where(
        100 * F.col("both") >= percent * (F.col("nx") + F.col("ny") - F.col("both"))
    ).select("a", "b")


def _least_alike(percent: int) -> int:
    """How many bins of two sketches agree, at the least, if the texts are to be compared in full."""
    return int(BINS * max(0.0, percent / 100 - 0.2))


def _likely(pairs: DataFrame, leads: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (``a``, ``b``), those whose set sizes and sketches allow a link."""
    side = lambda key, n, bands: leads.select(F.col("id").alias(key), F.col("n_shingles").alias(n), F.col("bands").alias(bands))
    lanes = " + ".join(f"cast(z & {mask}L = 0 as int)" for mask in (0xFFFF, 0xFFFF << 16, 0xFFFF << 32, -1 << 48))
    alike = F.expr(f"aggregate(zip_with(x, y, (p, q) -> p ^ q), 0, (n, z) -> n + {lanes})")
    return pairs.join(side("a", "nx", "x"), "a").join(side("b", "ny", "y"), "b").where(
        (100 * F.least("nx", "ny") >= percent * F.greatest("nx", "ny")) & (alike >= _least_alike(percent))
    ).select("a", "b")


def _candidates(block: pa.Table, component: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each left row of a block, the right rows of other components that it may be linked to.

    The caller may merge components between two steps. Texts that share several
    buckets meet in the first of them only.
    """
    left, ids, size = (np.asarray(block.column(c).combine_chunks()) for c in ("left", "id", "n_shingles"))
    bands = np.asarray(block.column("bands").combine_chunks().flatten()).reshape(len(ids), BINS // BAND)
    values, band, least = bands.view(np.uint16), block.column("band")[0].as_py(), _least_alike(percent)
    right = np.flatnonzero(~left)
    for i in np.flatnonzero(left):
        near = right[component[right] != component[i]]
        near = near[100 * np.minimum(size[near], size[i]) >= percent * np.maximum(size[near], size[i])]
        near = near[(values[near] == values[i]).sum(axis=1) >= least]
        if len(near):
            near = near[(bands[near] == bands[i]).argmax(axis=1) == band]
        if len(near):
            yield i, near


def _with_candidates(percent: int):
    """The rows of a block that take part in a likely link."""

    def chosen(block: pa.Table) -> pa.Table:
        keep = np.zeros(block.num_rows, bool)
        for i, near in _candidates(block, np.asarray(block.column("component")), percent):
            keep[i] = keep[near] = True
        return block.filter(pa.array(keep))

    return chosen


def _joining(percent: int):
    """Links, confirmed on the full sets, that join the components of a block; one for each merger."""

    def links(block: pa.Table) -> pa.Table:
        ids, component = np.asarray(block.column("id")), np.asarray(block.column("component")).copy()
        sets = block.column("shingles").combine_chunks()
        codes = np.unique(np.asarray(sets.flatten()), return_inverse=True)[1]
        size = np.asarray(block.column("n_shingles"))
        start = np.cumsum(size) - size
        inside = np.zeros(len(codes), bool)
        out: list[tuple[int, int]] = []
        for i, near in _candidates(block, component, percent):
            own = codes[start[i]:start[i] + size[i]]
            inside[own] = True
            first = np.cumsum(size[near]) - size[near]
            at = np.arange(size[near].sum()) + np.repeat(start[near] - first, size[near])
            both = np.add.reduceat(inside[codes[at]], first, dtype=np.int64)
            inside[own] = False
            for j in near[100 * both >= percent * (size[near] + size[i] - both)]:
                if component[j] != component[i]:
                    component[component == component[j]] = component[i]
                    out.append((ids[i], ids[j]))
        a, b = np.array(out, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return links


def _between_components(members: DataFrame, leads: DataFrame, groups: DataFrame, documents: DataFrame,
                        percent: int, size: int) -> DataFrame:
    """Links that join the components which still meet in a bucket.

    Large buckets are cut into blocks of bounded size, and each pair of blocks is
    one task. Full sets travel only for rows with a likely link, once for a block.
    """
    named = members.where("n > 2").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    heads = groups.select(F.col("id").alias("lead"), F.col("component").alias("home"))
    named = written(named.join(heads, "lead", "left").withColumn("home", F.coalesce("home", "lead")))
    weight = F.sum(F.col("n_shingles") + ROW_SHINGLES)
    away = named.where("component <> home").groupBy("band", "value").agg(weight.alias("left_weight"))
    open_rows = named.where("id <> lead").join(away, ["band", "value"]).join(leads.select("id", "bands"), "id")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_SHINGLES).cast("int")
    part = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    columns = ["band", "value", "id", "component", "n_shingles", "bands"]
    left = open_rows.where("component <> home").select(
        *columns, F.lit(True).alias("left"), part("left_weight").alias("row"), each("weight").alias("column"))
    right = open_rows.select(
        *columns, F.lit(False).alias("left"), each("left_weight").alias("row"), part("weight").alias("column"))
    rows = left.unionByName(right)
    block = ["band", "value", "row", "column"]
    likely = written(rows.groupBy(*block).applyInArrow(_with_candidates(percent), rows.schema))
    sets = written(shingle_sets(documents, likely.select("id").distinct(), size))
    return likely.join(sets, "id").groupBy(*block).applyInArrow(_joining(percent), "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Link documents whose sets of word shingles overlap enough, and name each group.

    ``documents`` has ``id`` (``bigint``, unique) and ``text``; other columns are
    ignored. Words are parted by ASCII white space and compare with A-Z as a-z. A
    text's set holds its distinct runs of ``size`` words, or its whole sequence if
    it is shorter. Two texts are linked if the sets' intersection is at least
    ``percent`` hundredths of their union.

    Returns for each document ``id``, ``n_shingles`` and ``component``, the smallest
    id that links lead to. Null texts and texts without words have an empty set
    and stay alone. Equal sets are one class from the start, so any number of
    copies costs no comparison. An empty table gives an empty result.

    Classes meet in buckets, one for each band of their sketches. Every class is
    first compared with its bucket's smallest id, which joins most of a group at
    a cost that follows its size. Where a bucket still holds several components,
    the members outside the lead's component are compared with the rest, in
    blocks. Set sizes and sketches rule pairs out; every link is confirmed on the
    full sets.
    """
    documents = documents.select(F.col("id").cast("bigint").alias("id"), "text")
    signature = written(signatures(documents, size))
    classes = signature.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("id").alias("class"))
    leads = written(
        signature.join(classes.select(F.col("class").alias("id")), "id", "left_semi").select("id", "n_shingles", "bands")
    )
    placed = leads.select("id", "n_shingles", F.posexplode("bands").alias("band", "value"))
    buckets = placed.groupBy("band", "value").agg(
        F.min("id").alias("lead"), F.count("*").alias("n"), F.sum(F.col("n_shingles") + ROW_SHINGLES).alias("weight")
    ).where("n > 1")
    members = written(placed.join(buckets, ["band", "value"]))

    pairs = members.where("id <> lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct()
    links = written(_confirmed(written(_likely(pairs, leads, percent)), documents, percent, size))
    groups = connected_components(links)
    joining = written(_between_components(members, leads, groups, documents, percent, size))
    groups = connected_components(links.unionByName(joining))

    classes = classes.join(groups.withColumnRenamed("id", "class"), "class", "left").select(
        "set_hash", "n_shingles", F.coalesce("component", "class").alias("component"))
    return signature.select("id", "n_shingles", "set_hash").join(classes, ["set_hash", "n_shingles"], "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``, and which document of each stays."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    groups = near_duplicate_groups(documents.select(F.col("doc_id").alias("id"), "text"))
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )

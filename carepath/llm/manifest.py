"""A manifest of a dataset: hash trees over all rows, with a proof for each row."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.operators.ranking import number_within, running_within

from .stages import written

#: Nodes that are hashed together, and ids whose marks are counted together, as powers of two.
FAN_BITS, BUCKET_BITS = 4, 15
FAN = 1 << FAN_BITS


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of the values in a row: each as its length in bytes, a colon and itself, or ``-`` if null."""
    written_out = lambda c: F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
    return F.sha2(F.concat(*map(written_out, columns)), 256)


def positions(rows: DataFrame) -> DataFrame:
    """The rows of (``grp``, ``id``, ...) with ``pos``, how many smaller ids their group has, and ``n``, its size.

    Every id is a mark in its group's bitmap, of which only words with a mark are kept.
    A directory tells how many marks lie before each word, so a row finds its place by
    counting the marks before its own, and rows are never sorted. Ids must not be null;
    each one counts once.
    """
    word, bit = F.shiftright("id", 6), "cast(id & 63 as int)"
    marks = rows.groupBy("grp", word.alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("bits"))
    marks = written(marks.select(
        "grp", "word", F.shiftright("word", BUCKET_BITS - 6).alias("bucket"), "bits", F.bit_count("bits").cast("bigint").alias("marks")))
    sizes = written(marks.groupBy("grp", "bucket").agg(F.sum("marks").alias("size")))
    totals = sizes.groupBy("grp").agg(F.sum("size").alias("n"))
    sums = running_within(sizes, ["grp"], ["bucket"], "size").join(totals, "grp")
    before = sums.select("grp", "bucket", (F.col("running") - F.col("size")).alias("before"), "n")
    earlier = Window.partitionBy("grp", "bucket").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    inside = marks.withColumn("inside", F.coalesce(F.sum("marks").over(earlier), F.lit(0)))
    directory = inside.join(before, ["grp", "bucket"]).select("grp", "word", "bits", (F.col("before") + F.col("inside")).alias("before"), "n")
    lower = F.expr(f"bit_count(bits & ~shiftleft(-1L, {bit}))")
    found = rows.withColumn("word", word).join(directory, ["grp", "word"])
    return found.select(*rows.columns, (F.col("before") + lower).alias("pos"), "n")


def _runs(nodes: DataFrame) -> DataFrame:
    """Successive nodes of a group in runs of up to ``FAN``, in slots keyed by place, and each run's digest."""
    slot = F.struct(F.col("pos").bitwiseAND(FAN - 1).cast("int").alias("slot"), "digest", "row")
    runs = nodes.groupBy("grp", "n", F.shiftright("pos", FAN_BITS).alias("run")).agg(F.array_sort(F.collect_list(slot)).alias("nodes"))
    return written(runs.withColumn("digest", F.sha2(F.array_join("nodes.digest", ""), 256)))


def beside(digests: str, at: str) -> Column:
    """The digests left and right of the one at a place, each side joined."""
    return F.expr(f"struct(array_join(slice({digests}, 1, {at}), '') as left, array_join(slice({digests}, {at} + 2, {FAN}), '') as right)")


def hash_trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tree of every group of (``grp``, ``n``, ``pos``, ``digest``, ``row``); places count from 0 to ``n`` - 1.

    Returns ``grp`` and ``top`` of each tree, and the lowest runs: ``grp``, ``run``,
    ``nodes`` and ``path``, the digests beside the run's own at each level above it.
    Each level is a grouped aggregation with at most ``FAN`` nodes a key, and there are
    as many levels as the largest group needs.
    """
    levels = [_runs(nodes)]
    most = levels[0].agg(F.max("n")).first()[0] or 0
    while most > FAN:
        upper = levels[-1].where(F.col("n") > FAN).select(
            "grp", F.shiftright(F.col("n") + FAN - 1, FAN_BITS).alias("n"), F.col("run").alias("pos"), "digest", F.lit(None).cast("int").alias("row"))
        levels.append(_runs(upper))
        most = (most + FAN - 1) >> FAN_BITS
    # the last run of a larger group may hold a single node, which is hashed; a group's only node is not
    top = F.when(F.col("n") == 1, F.col("nodes")[0]["digest"]).otherwise(F.col("digest")).alias("top")
    tops = levels[0].where(F.col("n") <= FAN).select("grp", top)
    for runs in levels[1:]:
        tops = tops.unionByName(runs.where(F.col("n") <= FAN).select("grp", top))
    nothing = F.expr("cast(array() as array<struct<left:string,right:string>>)")
    found = levels[-1].withColumn("path", nothing)
    for runs in levels[-2::-1]:
        above = found.select("grp", "run", "path", F.col("nodes.digest").alias("digests"), F.posexplode("nodes.slot").alias("at", "slot"))
        above = above.select("grp", (F.shiftleft("run", FAN_BITS) + F.col("slot")).alias("run"), F.concat(F.array(beside("digests", "at")), "path").alias("path"))
        found = written(runs.join(above, ["grp", "run"], "left").withColumn("path", F.coalesce("path", nothing)))
    return tops, found


def manifest(rows: DataFrame) -> DataFrame:
    """Proofs that rows of (``id``, ``source``, ``leaf``, ``claimed``) belong to the dataset.

    ``leaf`` is a row's digest, ``claimed`` the digest of the row as someone else holds
    it. Each source has a tree over its leaves by ascending id, and one tree joins all
    sources by name, null first. Returns ``id``, ``leaf``, ``subroot`` (the source's
    top), ``root``, ``proof`` (the digest of all digests beside the way from leaf to
    root), ``folded`` (the root that ``claimed`` leads to) and ``verified``.

    Rows of one source that share an id are one leaf, the one with the smallest digest,
    and are returned once. A row without an id has no place: all but its leaf is null,
    and it is not verified. An empty table gives an empty result. Other columns are
    ignored.
    """
    group = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = rows.select(F.col("id").cast("bigint").alias("id"), group.alias("grp"), "leaf", "claimed")
    leaves = rows.where("id is not null").groupBy("grp", "id").agg(F.min(F.struct("leaf", "claimed")).alias("x"))
    placed = positions(written(leaves.select("grp", "id", "x.leaf", "x.claimed")))
    tops, runs = hash_trees(placed.select("grp", "n", "pos", F.col("leaf").alias("digest"), F.struct("id", "claimed").alias("row")))
    sources = written(number_within(tops, [], ["grp"], rn="place", rn_type="bigint"))
    joined = sources.select(
        F.lit("").alias("grp"), F.lit(sources.count()).cast("bigint").alias("n"), (F.col("place") - 1).alias("pos"), F.col("top").alias("digest"), F.col("grp").alias("row"))
    tops, source_runs = hash_trees(joined)
    root = F.lit(next((row.top for row in tops.take(1)), None)).cast("string")
    step = lambda path: F.when(F.col("n") > 1, F.concat(F.array(beside("digests", "at")), path)).otherwise(path)
    exploded = lambda frame: frame.select(
        *(c for c in frame.columns if c not in ("nodes", "digest")), F.col("nodes.digest").alias("digests"), F.posexplode("nodes").alias("at", "node"))
    ways = exploded(source_runs.drop("grp")).select(
        F.col("node.row").alias("grp"), F.col("node.digest").alias("subroot"), root.alias("root"), step(F.col("path")).alias("way"))
    proven = exploded(runs.join(ways, "grp")).select(
        "node.row.id", F.col("node.digest").alias("leaf"), "subroot", "root", "node.row.claimed", step(F.concat("path", "way")).alias("path"))
    up = F.aggregate("path", F.col("claimed"), lambda below, x: F.sha2(F.concat(x["left"], below, x["right"]), 256))
    sides = F.array_join(F.transform("path", lambda x: F.concat(x["left"], x["right"])), "")
    proven = proven.select("id", "leaf", "subroot", "root", F.sha2(sides, 256).alias("proof"), up.alias("folded"))
    proven = proven.withColumn("verified", F.col("folded") == F.col("root"))
    unknown = F.lit(None).cast("string")
    return proven.unionByName(rows.where("id is null").select(
        "id", "leaf", *(unknown.alias(c) for c in ("subroot", "root", "proof", "folded")), F.lit(False).alias("verified")))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the table ``documents``, checked against copies of which some were altered.

    In a fifth of the rows, by id, the copy's capital letters A-Z have become small.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = documents.select(
        F.col("doc_id").alias("id"), "source", digest(F.col("text")).alias("leaf"),
        F.when(altered, digest(small)).alias("changed")).withColumn("claimed", F.coalesce("changed", "leaf"))
    return manifest(rows).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"), "verified")

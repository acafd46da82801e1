"""Prepare a text corpus for training: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``. ``docs`` has the columns of the table
``documents``, of which ``doc_id``, ``text`` and, for the quality rules, ``lang`` are used
and any others are carried along; ``sf_dir`` is the folder with the source tables. All stages but the last return
the same columns. Stages keep rows with a null id, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.bpe import encode_and_decode
from carepath.llm.contamination import contamination
from carepath.llm.lines import repeated_lines, without_lines
from carepath.llm.near_duplicates import near_duplicate_groups
from carepath.llm.quality import quality_report
from carepath.llm.stages import written


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones."""
    ids = written(rejected.select(F.col("id").alias("doc_id")).distinct())
    return docs.join(ids, "doc_id", "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or do not read like a known language."""
    report = quality_report(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    return _without(docs, report.where("not kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier line repeats; drop documents that have nothing else.

    ``n_chars``, where present, is set to the new length of a text that lost lines.
    """
    gone = repeated_lines(_texts(docs)).groupBy("id").agg(F.collect_set("line").alias("lines"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(gone.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    rows = rows.select("row", "lines", without_lines("row.text", "lines").alias("left"))
    changed = {"text": F.col("left")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("lines").isNull(), F.col("row.n_chars")).otherwise(F.length("left")).cast(kind)
    return rows.where("lines is null or left rlike '\\\\S'").select(
        *(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(_texts(docs)).where("id <> component"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select(F.col("item_id").alias("item"), "text")
    return _without(docs, contamination(_texts(docs), benchmark).where("contaminated"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text, and the text that they decode to.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_and_decode(_texts(docs), vocabulary).select(
        F.col("id").alias("doc_id"), "text", "tokens", F.size("tokens").cast("bigint").alias("n_tokens"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("BPE encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs

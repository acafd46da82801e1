"""Conversations rendered for training from every speaker's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYSTEM = "system"


def plain(text: str) -> Column:
    """The text with a backslash in each ``<|``, so that no part of it reads as a marker.

    Where it has backslashes there already, they become one more, so the text can be recovered.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def one_line(name: str) -> Column:
    """The name as it stands inside a marker: on one line, with a backslash before each ``|`` and backslash."""
    return F.regexp_replace(F.regexp_replace(name, r"([|\\])", r"\\$1"), r"[\r\n]", " ")


def perspectives(turns: DataFrame) -> DataFrame:
    """Each conversation once per participant, with that speaker as the assistant.

    ``turns`` has ``conversation``, ``turn``, ``speaker`` and ``text``; other columns are
    ignored. Every speaker but ``system`` is a participant. Returns a row for each
    participant and turn: ``conversation``, ``assistant`` (whose perspective it is),
    ``turn``, ``role`` (``assistant``, ``user`` or ``system``), ``name`` (of a user),
    ``segment`` (the turn as rendered) and ``train_from`` and ``train_to``, the
    characters of the segment to learn from. Only the assistant's words and end mark are
    learned; the two are equal elsewhere. A dialogue is its segments in order of
    ``turn``. Markers inside texts and names are escaped, so nobody can write another's turn.

    A turn without a speaker is shown as an unnamed user; a null text is empty. Repeated
    turns are rendered each time; turns without a conversation are left out, and so is
    a conversation in which nobody but the system speaks. Turns stay rows of their own,
    so the longest conversation needs no more memory than a short one.
    """
    turns = turns.where("conversation is not null").select("conversation", "turn", "speaker", F.coalesce("text", F.lit("")).alias("text"))
    people = turns.where((F.col("speaker") != SYSTEM) & F.col("speaker").isNotNull()).select("conversation", F.col("speaker").alias("assistant")).distinct()
    role = F.when(F.col("speaker") == SYSTEM, SYSTEM).when(F.col("speaker") == F.col("assistant"), "assistant").otherwise("user")
    rows = turns.join(people, "conversation").withColumn("role", role)
    rows = rows.withColumn("name", F.when(F.col("role") == "user", F.col("speaker")))
    head = F.concat(F.lit("<|"), "role", F.coalesce(F.concat(F.lit(" name="), one_line("name")), F.lit("")), F.lit("|>\n"))
    segment = F.concat(head, plain("text"), F.lit("<|end|>\n"))
    learned = F.when(F.col("role") == "assistant", F.length(segment) - 1).otherwise(F.length(head))
    return rows.select(
        "conversation", "assistant", "turn", "role", "name", segment.alias("segment"),
        F.length(head).alias("train_from"), learned.alias("train_to"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the table ``conversations`` from each participant's perspective."""
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    return perspectives(turns.select(F.col("conv_id").alias("conversation"), "turn", F.col("role").alias("speaker"), "text")).withColumnRenamed(
        "conversation", "conv_id")

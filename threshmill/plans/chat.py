"""Validate and assemble conversations from a chat log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from threshmill.functions.sensitive import mask_sensitive
from threshmill.functions.tokens import get_session_vocabulary, token_count
from threshmill.operators.conversations import render, get_latest_messages, validate
from threshmill.operators.exact_copies import mark_duplicates
from threshmill.operators.joins import lookup
from threshmill.scratch import checkpoint
from threshmill.sources.catalog import read_table
from threshmill.sources.outputs import Outputs


def validate_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag conversations with missing turns, an invalid role order or an unanswered last turn."""
    return validate(get_latest_messages(read_table(spark, data_dir, "chat_turns")))


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each conversation's messages in turn order and render them as a single string."""
    return render(get_latest_messages(read_table(spark, data_dir, "chat_turns")))


def build_chat_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate, mask and deduplicate the chat log, and write the result to ``conversations``.

    Invalid conversations go to ``quarantine`` with their flags, and duplicates to ``duplicates``.
    """
    out = Outputs(spark, out_dir)
    messages = checkpoint(
        get_latest_messages(read_table(spark, data_dir, "chat_turns"))
    )
    invalid = out.table("quarantine").overwrite(
        validate(messages).where("NOT is_valid")
    )

    valid = lookup(messages, invalid.select("conv_id"), ["conv_id"], "left_anti")
    rendered = render(
        valid.withColumn("text", mask_sensitive(col("text")))
    ).withColumns(
        {"n_turns": size("messages").cast("long"), "outcome": lit(None).cast("string")}
    )
    flagged = mark_duplicates(checkpoint(rendered), "conv_id", text="rendered")
    duplicates = flagged.where("outcome = 'duplicate'").select(
        "conv_id", "n_turns", "duplicate_of"
    )
    n_tokens = token_count(col("rendered"), get_session_vocabulary(spark)).alias(
        "n_tokens"
    )
    columns = ["conv_id", "n_turns", "messages", "rendered", n_tokens]
    deduplicated = flagged.where("outcome = 'kept'").select(columns)

    outputs_by_outcome = {
        "kept": out.table("conversations").overwrite(deduplicated),
        "duplicate": out.table("duplicates").overwrite(duplicates),
    }
    all_outcomes = invalid.withColumn("outcome", lit("invalid"))
    for outcome, df in outputs_by_outcome.items():
        labelled = df.withColumn("outcome", lit(outcome))
        all_outcomes = all_outcomes.unionByName(labelled, allowMissingColumns=True)
    return all_outcomes.select("conv_id", "n_turns", "outcome", "rendered", "n_tokens")

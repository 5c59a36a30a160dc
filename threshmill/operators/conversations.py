"""Process chat logs with one row per message: ``conv_id``, ``turn``, ``role`` and ``text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    format_string,
    length,
    lit,
    max_by,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from threshmill.functions.common import floor_divide

# Format string for one message. The placeholders are the role and the text.
MESSAGE_TEMPLATE = "<|%s|>\n%s\n"

_ROLE_LETTERS = {"system": "s", "user": "u", "assistant": "a"}
_TURNS_PER_CHUNK = 1 << 16


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by conversation and turn, keeping the message with the highest ``message_id``."""
    return messages.groupBy("conv_id", "turn").agg(
        *(max_by(name, "message_id").alias(name) for name in ("role", "text"))
    )


def validate(messages: DataFrame) -> DataFrame:
    """Return the turn count, three validation error flags and ``is_valid`` per conversation.

    Expects deduplicated messages. Turns must be consecutive from 0. After an optional ``system``
    turn, ``user`` and ``assistant`` must alternate, starting with ``user``. The last turn must not
    be a ``user`` turn.
    """

    def encode_role_sequence(order_column: str) -> Column:
        # Collapse consecutive user/assistant pairs into one, so a valid sequence has at most four
        # letters. Each chunk reduces to a few characters, however long the conversation is.
        ordered_roles = sort_array(collect_list(struct(order_column, "roles")))["roles"]
        collapsed = regexp_replace(array_join(ordered_roles, ""), "(?:ua)++", "ua")
        return when(length(collapsed) <= 4, collapsed).otherwise("?").alias("roles")

    role_letters = [
        when(col("role") == role, letter) for role, letter in _ROLE_LETTERS.items()
    ]
    chunk_stats = (
        messages.withColumn("roles", coalesce(*role_letters, lit("?")))
        .groupBy(
            "conv_id", floor_divide(col("turn"), _TURNS_PER_CHUNK).alias("stretch")
        )
        .agg(
            count("*").alias("n_turns"),
            F.min("turn").alias("first_turn"),
            F.max("turn").alias("last_turn"),
            max_by("roles", "turn").alias("last_role"),
            encode_role_sequence("turn"),
        )
    )
    n_turns = F.sum("n_turns")
    return (
        chunk_stats.groupBy("conv_id")
        .agg(
            n_turns.alias("n_turns"),
            ((F.min("first_turn") != 0) | (F.max("last_turn") != n_turns - 1)).alias(
                "has_gap"
            ),
            encode_role_sequence("stretch"),
            (max_by("last_role", "stretch") == "u").alias("unanswered"),
        )
        .withColumn("bad_role_order", ~col("roles").rlike("^s?(u|ua|uau)$"))
        .withColumn("is_valid", expr("NOT (has_gap OR bad_role_order OR unanswered)"))
        .select(
            "conv_id", "n_turns", "has_gap", "bad_role_order", "unanswered", "is_valid"
        )
    )


def render(messages: DataFrame, template: str = MESSAGE_TEMPLATE) -> DataFrame:
    """Return the ordered ``messages`` and ``rendered`` text of each conversation.

    Expects deduplicated messages. Each conversation becomes one row, so it must fit in memory.
    """

    def drop_turn(message: Column) -> Column:
        return message.dropFields("turn")

    def format_message(message: Column) -> Column:
        fields = (coalesce(message[name], lit("")) for name in ("role", "text"))
        return format_string(template, *fields)

    sorted_messages = sort_array(collect_list(struct("turn", "role", "text")))
    return (
        messages.groupBy("conv_id")
        .agg(transform(sorted_messages, drop_turn).alias("messages"))
        .withColumn("rendered", array_join(transform("messages", format_message), ""))
    )

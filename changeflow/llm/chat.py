"""Deduplicate chat logs by prefix and format them as training text.

A service that logs every request stores a new snapshot of a conversation each time it grows. Each
turn gets a rolling hash of the conversation up to that turn; a conversation whose final hash occurs
inside another is a prefix of it. Only hashes are compared, and only retained text is shuffled.

Input columns are ``conv_id``, ``turn``, ``role`` and ``text``. Duplicate rows count once, and rows
with a null ``conv_id`` are dropped. A null role becomes ``unknown`` and null text becomes empty.
Turn numbers only define the sort order: nulls sort last, and ties are broken by role and then by a
digest of the text. Text is never truncated, and other columns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.side_tables import materialize_for_join
from changeflow.llm.texts import whole_text
from changeflow.sources.scratch import materialize

_LAST_TURN = 2**63 - 1

# Hash and render conversations in parts of 2**12 turn numbers so a long one cannot overload a task.
_PART_SHIFT = 12
_PART_KEYS = ["conv_id", "part"]

_DIGEST_BYTES = 12
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns count toward training loss."""

    turn_start: str = "<|im_start|>"
    after_role: str = "\n"
    turn_end: str = "<|im_end|>"
    after_turn: str = "\n"
    learned_role: str = "assistant"


def deduplicate_conversations(turns_df: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a prefix of a longer one.

    Output columns are ``conv_id``, ``n_turns`` and ``n_copies``. Exact duplicates are represented
    by the lowest id and counted in ``n_copies``.
    """
    return _find_maximal_conversations(turns_df).drop("last_part")


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``deduplicate_conversations`` output with ``part``, ``text`` and ``loss_spans``.

    Loss spans are half-open code point ranges covering the text of ``learned_role`` turns, including
    end tokens. Special tokens in a role or text are escaped with a space to prevent turn injection.
    Turns 0 to 4095 form part 0, and each further range of 4096 turn numbers gets its own row.
    Unnumbered turns are appended to the last part. Empty input produces no rows.
    """
    part = F.least(_part_index("turn"), "last_part").alias("part")
    grouped_df = (
        _normalize_turns(turns_df)
        .join(materialize_for_join(_find_maximal_conversations(turns_df)), "conv_id")
        .groupBy("conv_id", part, "n_turns", "n_copies")
        .agg(F.collect_set(F.struct("turn", "role", "text")).alias("turns"))
        .withColumn(
            "turns",
            F.sort_array(F.transform("turns", lambda t: _format_turn(t, template))),
        )
    )
    rendered_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["header"], turn["body"], F.lit(template.after_turn)),
    )
    output_columns = {
        "text": F.array_join(rendered_turns, ""),
        "loss_spans": _loss_spans("turns", template),
    }
    return grouped_df.withColumns(output_columns).drop("turns")


def _normalize_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce("turn", F.lit(_LAST_TURN)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        whole_text(),
    )


def _find_maximal_conversations(turns_df: DataFrame) -> DataFrame:
    """Return deduplicated conversations, each with the ``last_part`` containing a numbered turn."""
    parts_df = _hash_parts(turns_df)
    numbered_part = F.nullif("part", _part_index(F.lit(_LAST_TURN)))
    conversations_df = parts_df.groupBy("conv_id").agg(
        F.sum(F.size("digests")).alias("n_turns"),
        F.sum("total").alias("prefix"),
        F.zeroifnull(F.max(numbered_part)).alias("last_part"),
    )
    distinct_df = conversations_df.groupBy("n_turns", "prefix").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_copies"),
        F.min_by("last_part", "conv_id").alias("last_part"),
    )
    maximal_df = distinct_df.join(
        _get_proper_prefixes(parts_df), ["n_turns", "prefix"], "left_anti"
    )
    return maximal_df.select("conv_id", "n_turns", "n_copies", "last_part")


def _hash_parts(turns_df: DataFrame) -> DataFrame:
    """Compute each part's ordered ``digests``, ``turns_before``, ``terms`` and their ``total``.

    Each term is a 96-bit hash of a turn's digest and position. A prefix hash is the sum of its terms.
    """
    turn = F.struct("turn", "role", _digest(F.col("role"), F.col("text")))
    digests = F.sort_array(F.collect_set(turn))["digest"].alias("digests")
    turns_by_part = _normalize_turns(turns_df).groupBy(
        "conv_id", _part_index("turn").alias("part")
    )
    parts_df = materialize(turns_by_part.agg(digests))

    def hash_turn(digest: Column, index: Column) -> Column:
        hash_inputs = [F.col("turns_before") + index, digest]
        return F.xxhash64(*hash_inputs).cast("decimal(19)") * 2**32 + F.hash(
            *hash_inputs
        )

    return (
        _with_preceding_sum(parts_df, F.size("digests"), "turns_before")
        .withColumn("terms", F.transform("digests", hash_turn))
        .withColumn(
            "total",
            F.aggregate("terms", F.lit(0).cast("decimal(38)"), lambda acc, x: acc + x),
        )
    )


def _get_proper_prefixes(parts_df: DataFrame) -> DataFrame:
    """Return ``n_turns`` and the ``prefix`` hash for each distinct proper conversation prefix."""
    preceding_window = (
        Window.partitionBy(_PART_KEYS).orderBy("at").rowsBetween(*_PRECEDING_ROWS)
    )
    prefix_hash = F.col("hash_before") + F.zeroifnull(
        F.sum("term").over(preceding_window)
    )
    return (
        _with_preceding_sum(parts_df, F.col("total"), "hash_before")
        .repartition(*_PART_KEYS)
        .select(
            *_PART_KEYS,
            "turns_before",
            "hash_before",
            F.posexplode("terms").alias("at", "term"),
        )
        .select(
            (F.col("turns_before") + F.col("at")).alias("n_turns"),
            prefix_hash.alias("prefix"),
        )
        .distinct()
    )


def _with_preceding_sum(
    parts_df: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over a conversation's earlier parts, shuffling only keys and values."""
    preceding_window = (
        Window.partitionBy("conv_id").orderBy("part").rowsBetween(*_PRECEDING_ROWS)
    )
    sums_df = parts_df.select(
        *_PART_KEYS, F.sum(value).over(preceding_window).alias(output_col)
    ).where(F.isnotnull(output_col))
    return parts_df.join(materialize_for_join(sums_df), _PART_KEYS, "left").withColumn(
        output_col, F.zeroifnull(output_col)
    )


def _digest(role: Column, text: Column) -> Column:
    full_digest = F.unhex(F.sha2(F.concat_ws(" ", F.length(role), role, text), 256))
    return F.substring(full_digest, 1, _DIGEST_BYTES).alias("digest")


def _part_index(turn: Column | str) -> Column:
    return F.shiftright(turn, _PART_SHIFT)


def _format_turn(turn: Column, template: ChatTemplate) -> Column:
    """Build a struct of a turn's sort keys followed by its ``header`` and ``body``."""
    role, text = turn["role"], turn["text"]
    header = F.concat(
        F.lit(template.turn_start),
        _escape_special_tokens(role, template),
        F.lit(template.after_role),
    )
    body = F.concat(_escape_special_tokens(text, template), F.lit(template.turn_end))
    sort_keys = [turn["turn"].alias("turn"), role.alias("role"), _digest(role, text)]
    return F.struct(*sort_keys, header.alias("header"), body.alias("body"))


def _escape_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for token in (template.turn_start, template.turn_end):
        text = F.replace(text, F.lit(token), F.lit(f"{token[:1]} {token[1:]}"))
    return text


def _loss_spans(turns_col: str, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.learned_role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + len(template.after_turn)).alias("length"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(turns_col, initial_state, add_turn)["spans"]

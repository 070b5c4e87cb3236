"""Format chat turns as training text with a loss mask, and parse it back, using only Spark expressions.

A message is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are merged into
one message, with ``<|im_sep|>`` between their texts. Roles and texts are escaped by inserting a backslash
after any '<' that precedes '|' or a backslash. This prevents marker injection and is fully reversible.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    flatten,
    isnull,
    length,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    transform,
    when,
)

from cardsieve.llm.text import column, to_valid_utf8
from cardsieve.operators.lookups import Sized, join_groups
from cardsieve.session import store

MESSAGE_START = "<|im_start|>"
MESSAGE_END = "<|im_end|>\n"
TURN_BREAK = "<|im_sep|>"
# Placeholder for a line feed inside a role, where a literal one would terminate the header.
_ROLE_LINE_FEED = "<|lf|>"
FOLD_BLOCK_SIZE = 128


def format_conversations(
    turns: DataFrame,
    keys: Sequence[str] = ("conv_id",),
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 4096,
) -> DataFrame:
    """Format each conversation as one row of training text with a loss mask.

    The output columns are ``keys``, ``part``, ``open_role``, ``n_messages``, ``formatted`` and ``loss_spans``.

    Spans are zero-based, end-exclusive ``(start, end)`` code point offsets that cover only the texts of
    ``loss_roles``. Turns are sorted by turn number, nulls last, with ties broken by role and text. A null role
    or text is treated as empty. Duplicate rows are preserved. Rows with a null key form one conversation.

    ``part`` is null unless a conversation has more than ``max_turns`` rows and so might not fit in one task.
    It is then split into one row per ``max_turns`` turns, numbered from 0, with spans relative to the start
    of the part. Concatenating the parts reproduces the full text. A part that starts mid-message reports that
    message's role as ``open_role`` and excludes the message from ``n_messages``.
    """
    if max_turns < 1:
        raise ValueError("A part must hold at least one turn")
    turn_number = column(turn_column).cast("bigint")
    text_fields = to_valid_utf8(role_column).alias("role"), to_valid_utf8(
        text_column
    ).alias("text")
    turn = struct(
        turn_number.isNull().alias("unnumbered"),
        turn_number.alias("number"),
        *text_fields,
    )
    ordered_df = _collect_turns(
        turns.select(struct(*map(column, keys)).alias("key"), turn.alias("turn")),
        max_turns,
    )

    single_turn_messages = transform(
        "turns",
        lambda turn: F.array(_make_message(turn["role"], F.array(turn["text"]))),
    )
    merged_df = ordered_df.select(
        "key",
        "part",
        expr("if(role_before = turns[0].role, role_before, NULL) AS open_role"),
        expr("role_after <=> element_at(turns, -1).role AS stays_open"),
        _fold_in_blocks(single_turn_messages, _merge_messages).alias("messages"),
    )

    def render(message: Column, index: Column) -> Column:
        include_header = (index > 0) | isnull("open_role")
        include_end_marker = (index < size("messages") - 1) | ~col("stays_open")
        return _render_message(message, include_header, include_end_marker, loss_roles)

    return merged_df.withColumn(
        "whole",
        _fold_in_blocks(flatten(transform("messages", render)), _concat_fragments),
    ).selectExpr(
        "key.*",
        "part",
        "open_role",
        "size(messages) - int(open_role IS NOT NULL) AS n_messages",
        "whole.text AS formatted",
        "whole.spans AS loss_spans",
    )


def parse_turns(formatted: Column, open_role: Column | None = None) -> Column:
    """Parse a formatted conversation into unescaped ``(role, text)`` turns. Pass ``open_role`` to parse a part."""
    if open_role is not None:
        with_header = concat(
            _format_header(open_role), substr(formatted, lit(len(TURN_BREAK) + 1))
        )
        formatted = coalesce(with_header, formatted)

    def parse_message(role_and_texts: Column) -> Column:
        role = _unescape(replace(role_and_texts[0], lit(_ROLE_LINE_FEED), lit("\n")))
        texts = split(
            replace(role_and_texts[1], lit(MESSAGE_END)), re.escape(TURN_BREAK)
        )
        return transform(
            texts,
            lambda text: struct(role.alias("role"), _unescape(text).alias("text")),
        )

    messages = _tail(split(formatted, re.escape(MESSAGE_START)))
    return flatten(
        transform(
            transform(messages, lambda message: split(message, "\n", 2)), parse_message
        )
    )


def extract_masked_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text covered by each span of a loss mask."""
    return transform(
        spans,
        lambda span: _unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _collect_turns(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Group sorted turns into parts of at most ``max_turns``, as ``(key, part, turns, role_before, role_after)``."""
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    oversized_keys = Sized.of(
        turns_df.groupBy("key").count().filter(col("count") > max_turns)
    )
    unsplit_df = (
        turns_df.join(oversized_keys.join_side, "key", "left_anti")
        .groupBy("key")
        .agg(sorted_turns)
    )
    unsplit_df = unsplit_df.selectExpr(
        "*",
        "bigint(NULL) AS part",
        "string(NULL) AS role_before",
        "string(NULL) AS role_after",
    )
    if not oversized_keys.measured["n_rows"]:
        return unsplit_df

    indexed_df = _with_turn_positions(
        turns_df.join(oversized_keys.join_side, "key", "left_semi")
    )
    indexed_df = indexed_df.selectExpr(
        "key", "turn", f"place DIV {max_turns} AS part", f"place % {max_turns} AS place"
    )
    prev_roles_df = indexed_df.filter(f"place = {max_turns - 1}").selectExpr(
        "key", "part + 1 AS part", "turn.role AS role_before"
    )
    next_roles_df = indexed_df.filter("place = 0").selectExpr(
        "key", "part - 1 AS part", "turn.role AS role_after"
    )
    combined_df = indexed_df.unionByName(
        prev_roles_df, allowMissingColumns=True
    ).unionByName(next_roles_df, allowMissingColumns=True)
    role_aggs = (F.max(name).alias(name) for name in ("role_before", "role_after"))
    return unsplit_df.unionByName(
        combined_df.groupBy("key", "part")
        .agg(sorted_turns, *role_aggs)
        .filter("size(turns) > 0")
    )


def _with_turn_positions(turns_df: DataFrame) -> DataFrame:
    """Add each turn's index in its conversation as ``place``, using per-partition sorts and cumulative offsets."""
    # Duplicate rows differ only by source partition, so include it in the range key to spread them out.
    partitioned_df = turns_df.withColumn(
        "origin", spark_partition_id()
    ).repartitionByRange("key", "turn", "origin")
    id_exprs = (
        "spark_partition_id() AS range_no",
        "monotonically_increasing_id() AS row_no",
    )
    partitioned_df = store(
        partitioned_df.sortWithinPartitions("key", "turn").selectExpr(
            "key", "turn", *id_exprs
        ),
        "long-conversations",
    )
    sizes_df = partitioned_df.groupBy("key", "range_no").agg(
        expr("count(*) AS size"), expr("max(row_no) + 1 AS end")
    )
    offsets_df = sizes_df.withColumn(
        "shift",
        expr("sum(size) OVER (PARTITION BY key ORDER BY range_no)") - col("end"),
    )
    return join_groups(
        partitioned_df, offsets_df, ["key", "range_no"], "size"
    ).selectExpr("key", "turn", "row_no + shift AS place")


def _escape(text: Column) -> Column:
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def _unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def _make_message(role: Column, texts: Column) -> Column:
    return struct(role.alias("role"), texts.alias("texts"))


def _merge_messages(earlier: Column, later: Column) -> Column:
    """Concatenate two message arrays, merging the messages at the boundary if they have the same role."""
    last, first = element_at(earlier, -1), later[0]
    boundary_message = _make_message(
        last["role"], concat(last["texts"], first["texts"])
    )
    merged = concat(
        F.slice(earlier, 1, size(earlier) - 1), F.array(boundary_message), _tail(later)
    )
    return when(last["role"] == first["role"], merged).otherwise(concat(earlier, later))


def _make_fragment(text: Column, n_chars: Column, spans: Column) -> Column:
    return struct(text.alias("text"), n_chars.alias("n_chars"), spans.alias("spans"))


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _format_header(role: Column) -> Column:
    return concat(
        lit(MESSAGE_START),
        replace(_escape(role), lit("\n"), lit(_ROLE_LINE_FEED)),
        lit("\n"),
    )


def _render_message(
    message: Column,
    include_header: Column,
    include_end_marker: Column,
    loss_roles: Sequence[str],
) -> Column:
    """Render each text of a message as a fragment, including its surrounding markers."""

    def render_fragment(text: Column, index: Column) -> Column:
        prefix = when(
            include_header & (index == 0), _format_header(message["role"])
        ).otherwise(TURN_BREAK)
        suffix = when(
            include_end_marker & (index == size(message["texts"]) - 1), MESSAGE_END
        ).otherwise("")
        end = length(prefix) + length(text)
        spans = F.filter(
            F.array(_make_span(length(prefix), end)),
            lambda _: message["role"].isin(*loss_roles),
        )
        return _make_fragment(concat(prefix, text, suffix), end + length(suffix), spans)

    return transform(transform(message["texts"], _escape), render_fragment)


def _concat_fragments(earlier: Column, later: Column) -> Column:
    offset = earlier["n_chars"]
    shifted_spans = transform(
        later["spans"],
        lambda span: _make_span(span["start"] + offset, span["end"] + offset),
    )
    return _make_fragment(
        concat(earlier["text"], later["text"]),
        offset + later["n_chars"],
        concat(earlier["spans"], shifted_spans),
    )


def _fold_in_blocks(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce a non-empty array with an associative function, working in blocks to limit accumulator copying."""

    def reduce_block(block: Column) -> Column:
        return aggregate(_tail(block), block[0], combine)

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array), lit(FOLD_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(array, start, FOLD_BLOCK_SIZE))

    return _evaluate_once(
        transform(_evaluate_once(items, split_into_blocks), reduce_block), reduce_block
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    return transform(F.array(value), func)[0]


def _tail(items: Column) -> Column:
    return F.slice(items, 2, size(items))

"""Format conversations as training transcripts, with round-trip validation.

A turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. Text containing these special tokens
could end its turn early or inject another. Each rendered turn is therefore parsed back and compared
with its source, and the escape level is raised until they match. Text that round-trips without
escaping, which is nearly all text, is left unchanged. No Python runs on the executors.

A null role or text is treated as empty. Turns are ordered by `turn` (nulls last), then role, then
text. Duplicate rows produce duplicate turns. Rows with a null `conv_id` form one conversation.
Other columns are ignored, and empty input gives empty output. Very long texts are not split.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    raise_error,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from shiptally.llm.corpus import let, clean_text

START, END = "<|im_start|>", "<|im_end|>"
SPECIAL_TOKENS = (START, END, "<|endoftext|>")

# Ordered replacements for each escape level. The parser reverses the last level, so the first two
# round-trip only if the text does not already contain these entities; the last one always does.
ESCAPE_LEVELS = ({}, {"<|": "&lt;|"}, {"&": "&amp;", "<|": "&lt;|"})
ROLE_ESCAPE = {"\n": "&#10;"}

TURNS_PER_PART = 256


def format_chats(
    turns_df: DataFrame,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render turns (conv_id, turn, role, text) as transcripts (conv_id, part, text, loss_spans).

    `loss_spans` locates the text of `trained_roles`, as `start` and exclusive `end` in code points.
    Each row covers `part_turns` turn numbers, which spreads very long conversations across tasks;
    concatenate the parts in order for the full transcript. `escaped_turns` counts the turns that
    needed escaping.
    """
    cleaned_df = turns_df.select(
        "conv_id",
        "turn",
        clean_text("role").alias("role"),
        clean_text("text").alias("text"),
    ).withColumn("level", _find_escape_level(col("role"), col("text")))
    part = coalesce(expr(f"turn div {int(part_turns)}"), lit(2**63 - 1))
    parts_df = cleaned_df.groupBy("conv_id", part.alias("part")).agg(
        sort_array(collect_list(struct("turn", "role", "text", "level"))).alias("turns")
    )

    def build_layout(turn: Column) -> Column:
        layouts = (
            when(
                turn["level"] == level,
                _build_turn_layout(turn["role"], turn["text"], escapes),
            )
            for level, escapes in enumerate(ESCAPE_LEVELS)
        )
        return let(
            coalesce(*layouts),
            lambda layout: layout.withField(
                "trained", turn["role"].isin(*trained_roles)
            ),
        )

    layouts_df = parts_df.select(
        "conv_id",
        "part",
        transform("turns", build_layout).alias("layouts"),
        size(F.filter("turns.level", lambda level: level > 0)).alias("escaped_turns"),
    )
    return layouts_df.select(
        "conv_id",
        "part",
        concat_ws("", transform("layouts", _render_turn)).alias("text"),
        _compute_loss_spans(col("layouts")).alias("loss_spans"),
        "escaped_turns",
    )


def parse_turns(transcript: Column) -> Column:
    """Parse a transcript into an array of (role, text) turns.

    Like a tokenizer, this treats every special token as a delimiter: each start token opens a
    turn, whose first line is the role, and which runs until the next special token.
    """

    def parse_turn(segment: Column) -> Column:
        for special_token in SPECIAL_TOKENS:
            segment = substring_index(segment, special_token, 1)
        return let(split(segment, "\n", 2), to_turn_struct)

    def to_turn_struct(fields: Column) -> Column:
        return struct(
            unescape(fields[0]).alias("role"), unescape(get(fields, 1)).alias("text")
        )

    segments = F.filter(split(transcript, re.escape(START)), lambda _, index: index > 0)
    return transform(segments, parse_turn)


def extract_trained_text(transcript: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without separators."""

    def extract_span(span: Column) -> Column:
        return unescape(
            transcript.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return concat_ws("", transform(loss_spans, extract_span))


def unescape(text: Column) -> Column:
    escapes = reversed((ESCAPE_LEVELS[-1] | ROLE_ESCAPE).items())
    return _apply_replacements(text, {escaped: plain for plain, escaped in escapes})


def _find_escape_level(role: Column, text: Column) -> Column:
    """Return the lowest level in `ESCAPE_LEVELS` at which the turn round-trips exactly."""
    expected = array(struct(role.alias("role"), text.alias("text")))
    candidate_levels = (
        when(
            parse_turns(_render_turn(_build_turn_layout(role, text, escapes)))
            == expected,
            level,
        )
        for level, escapes in enumerate(ESCAPE_LEVELS)
    )
    return coalesce(
        *candidate_levels, raise_error("a turn does not read back after escaping")
    )


def _build_turn_layout(role: Column, text: Column, escapes: dict[str, str]) -> Column:
    role = _apply_replacements(role, escapes | ROLE_ESCAPE) if escapes else role
    return struct(
        concat(lit(START), role, lit("\n")).alias("head"),
        _apply_replacements(text, escapes).alias("body"),
        lit(f"{END}\n").alias("tail"),
    )


def _render_turn(layout: Column) -> Column:
    return concat(layout["head"], layout["body"], layout["tail"])


def _compute_loss_spans(layouts: Column) -> Column:
    def accumulate(acc: Column, layout: Column) -> Column:
        start = acc["length"] + length(layout["head"])
        end = start + length(layout["body"])
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(layout["trained"], array_append(acc["spans"], span))
        return struct(
            (end + length(layout["tail"])).alias("length"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_acc = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return aggregate(layouts, initial_acc, accumulate)["spans"]


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text

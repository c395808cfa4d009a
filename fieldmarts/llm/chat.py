"""Format conversations as training texts with a loss mask, and parse them back into turns."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldmarts.llm.columns import let, or_empty, named_struct, running_sum
from fieldmarts.llm.frames import lookup, with_group_index
from fieldmarts.sources.scratch import materialize

ESCAPE = "\\"
TURN_ORDER = ("turn", "role", "text")
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 512


def _overlaps(first: str, second: str) -> bool:
    is_substring = first != second and first in second
    return is_substring or any(
        second.startswith(first[offset:]) for offset in range(1, len(first))
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders consecutive turns of one role as `start role body text joint text ... end`.

    The four markers and the `reserved` strings are control strings. Within a role or text, each is escaped with
    a backslash after its first character, and backslashes are doubled, so input can't inject a turn.
    """

    start: str = "<s>"
    body: str = "<sep>"
    joint: str = "<more>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<unk>")

    def __post_init__(self) -> None:
        if len(set(self.controls)) < len(self.controls) or any(
            len(c) < 2 or ESCAPE in c for c in self.controls
        ):
            raise ValueError(
                "Control strings must differ, and have two or more characters but no backslash"
            )
        for control, marker in product(self.controls, self.markers):
            if _overlaps(control, marker) or _overlaps(marker, control):
                raise ValueError(f"{control!r} and {marker!r} can overlap")

    @property
    def markers(self) -> tuple[str, ...]:
        return self.start, self.body, self.joint, self.end

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return F.regexp_replace(text, "|".join([re.escape(ESCAPE), *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.start), self.escape(role), F.lit(self.body))

    def read_turns(
        self, formatted: Column, role_before: Column | None = None
    ) -> Column:
        """Parse a formatted conversation into an array of its original (role, text) turns.

        A part of a split conversation can start mid-block, in which case it needs the previous turn's role.
        """
        if role_before is not None:
            with_header = F.concat(
                self.header(role_before),
                F.substr(formatted, F.lit(len(self.joint) + 1)),
            )
            formatted = F.when(formatted.startswith(self.joint), with_header).otherwise(
                formatted
            )

        def parse_block(fields: Column) -> Column:
            texts = F.split(
                F.substring_index(fields[1], self.end, 1), re.escape(self.joint)
            )
            return F.transform(
                texts,
                lambda text: named_struct(
                    role=self.unescape(fields[0]), text=self.unescape(text)
                ),
            )

        blocks = F.array_remove(F.split(formatted, re.escape(self.start)), "")
        return F.flatten(
            F.transform(
                blocks,
                lambda block: let(F.split(block, re.escape(self.body)), parse_block),
            )
        )

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""
        segments = F.transform(
            spans,
            lambda span: F.substr(
                formatted, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(F.concat_ws("", segments))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = TRAINED_ROLE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, is_whole, text, loss_spans) rows.

    Turns are collected and sorted, consecutive turns of the same role are merged into a block, and the blocks are
    concatenated. `loss_spans` holds the [start, end) code point offsets of each text from the `trained_role`.

    To bound row size and task memory, conversations longer than `turns_per_part` turns are split into parts of
    that size, numbered from 0. Concatenating the parts gives exactly the text of the unsplit conversation.

    A null role or text is treated as empty, a null turn sorts first, and rows with a null `conv_id` form one
    conversation. Turn numbers may have gaps. Ties on `turn` are broken by role and text, and duplicate rows are
    kept as separate turns. Texts are never truncated, other columns are ignored, and empty input gives no rows.
    """
    return format_parts(turns, template, trained_role, turns_per_part).drop(
        "role_before"
    )


def format_parts(
    turns: DataFrame,
    template: ChatTemplate,
    trained_role: str = TRAINED_ROLE,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return the `format_chats` output plus `role_before`, which lets each part be parsed independently."""
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn")
    df = turns.select(
        "conv_id", "turn", *[or_empty(name).alias(name) for name in ("role", "text")]
    )
    df = df.withColumn("key", F.xxhash64("conv_id"))
    turn_counts = df.groupBy("key").agg(F.count("*").alias("uses"))
    long_chats = materialize(
        turn_counts.where(F.col("uses") > turns_per_part).withColumn(
            "is_long", F.lit(True)
        )
    )
    if long_chats.isEmpty():
        parts = _collect_whole(df)
    else:
        flagged_turns = lookup(df, "key", long_chats, "is_long")
        split_parts = _collect_in_parts(flagged_turns.where("is_long"), turns_per_part)
        parts = _collect_whole(flagged_turns.where("is_long IS NULL")).unionByName(
            split_parts
        )
    segments = let(
        _merge_turns(F.col("turns")),
        lambda blocks: _render_segments(blocks, template, trained_role),
    )
    text = F.concat_ws("", "pieces.text").alias("text")
    spans = _loss_spans(F.col("pieces")).alias("loss_spans")
    return parts.withColumn("pieces", segments).select(
        "conv_id", "part", "is_whole", text, spans, "role_before"
    )


def _collect_whole(df: DataFrame) -> DataFrame:
    """Collect each conversation's sorted `turns` into a single part."""
    null_role = F.lit(None).cast("string")
    metadata = {
        "part": F.lit(0).cast("long"),
        "is_whole": F.lit(True),
        "role_before": null_role,
        "role_after": null_role,
    }
    sorted_turns = F.sort_array(F.collect_list(F.struct(*TURN_ORDER)))
    return df.groupBy("conv_id").agg(sorted_turns.alias("turns")).withColumns(metadata)


def _collect_in_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each part's sorted `turns`. Boundary turns also supply their role to the adjacent part."""
    prev_part, turn_part, next_part = (
        F.floor((F.col("number") + offset) / turns_per_part) for offset in (-1, 0, 1)
    )
    part, role = F.col("part"), F.col("role")
    return (
        with_group_index(df, TURN_ORDER, within=["conv_id"])
        .withColumn("part", F.explode(F.sequence(prev_part, next_part)))
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_list(F.when(turn_part == part, F.struct(*TURN_ORDER)))
            ).alias("turns"),
            F.max(F.when(turn_part < part, role)).alias("role_before"),
            F.max(F.when(turn_part > part, role)).alias("role_after"),
        )
        .where(F.size("turns") > 0)
        .withColumn("is_whole", F.lit(False))
    )


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive turns of the same role into (role, texts) blocks."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = named_struct(
            role=turn["role"], texts=F.array_append(last_block["texts"], turn["text"])
        )
        new_block = named_struct(role=turn["role"], texts=F.array(turn["text"]))
        merged = F.array_append(F.slice(blocks, 1, F.size(blocks) - 1), extended_block)
        return F.when(last_block["role"] == turn["role"], merged).otherwise(
            F.array_append(blocks, new_block)
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role string, texts array<string>>>"),
        append_turn,
    )


def _render_segments(
    blocks: Column, template: ChatTemplate, trained_role: str
) -> Column:
    """Render a part as (text, is_trained) segments. A block spanning several parts gets one header and end marker."""

    def make_markup(text: Column) -> Column:
        return named_struct(text=text, is_trained=F.lit(False))

    def render_block(block: Column, block_index: Column) -> Column:
        role = block["role"]
        is_continuation = (block_index == 0) & role.eqNullSafe(F.col("role_before"))
        continues_in_next_part = (block_index == F.size(blocks) - 1) & role.eqNullSafe(
            F.col("role_after")
        )
        header = template.header(role)

        def render_turn(text: Column, turn_index: Column) -> Column:
            prefix = F.when((turn_index == 0) & ~is_continuation, header).otherwise(
                template.joint
            )
            return F.array(
                make_markup(prefix),
                named_struct(
                    text=template.escape(text), is_trained=role == trained_role
                ),
            )

        suffix = make_markup(F.when(continues_in_next_part, "").otherwise(template.end))
        return F.array_append(
            F.flatten(F.transform(block["texts"], render_turn)), suffix
        )

    return F.flatten(F.transform(blocks, render_block))


def _loss_spans(segments: Column) -> Column:
    def to_span(segment: Column, end: Column) -> Column:
        return F.when(
            segment["is_trained"],
            named_struct(start=end - F.length(segment["text"]), end=end),
        )

    end_offsets = running_sum(
        F.transform(segments, lambda segment: F.length(segment["text"]))
    )
    return F.array_compact(F.zip_with(segments, end_offsets, to_span))

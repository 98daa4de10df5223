"""Render conversations as training text with a loss mask, and parse rendered text back into turns."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from snapmart.llm import ragged
from snapmart.llm.runtime import ship_package, text_slices
from snapmart.sources.scratch import materialise

_FORMATTED_SCHEMA = "conv_id long, part long, piece long, text string, loss_spans array<struct<start: long, end: long>>, whole boolean"

# Each turn has five segments: header, role name, name terminator, content and footer. Some may be empty.
_SEGMENTS_PER_TURN = 5
_CONTENT_SEGMENT_INDEX = 3


@dataclass(frozen=True)
class ChatTemplate:
    """Header and footer markers per role. For unknown roles, the three `other` markers delimit the name and content."""

    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self.control_strings}
        headers = [self.other[0], *(header for header, _ in self.roles.values())]
        if (
            any(
                len(marker) < 2 or "\\" in marker or first_chars & set(marker[1:])
                for marker in self.control_strings
            )
            or any(
                marker.startswith(prefix)
                for marker, prefix in permutations(self.control_strings, 2)
            )
            or len(set(headers)) < len(headers)
        ):
            raise ValueError(
                "markers need two characters and no backslash, and must not overlap or share a header"
            )

    @property
    def control_strings(self) -> list[str]:
        return sorted(
            {
                *self.other,
                *self.reserved,
                *(marker for pair in self.roles.values() for marker in pair),
            }
        )

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert a backslash after the first character of each control string."""
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.control_strings
        )
        return regexp_replace(text, "|".join([r"\\", *marker_patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, text: Column) -> Column:
        """Parse rendered text into an array of (`role`, `text`) structs using only its markers."""
        delimiters = {
            role: (re.escape(header), re.escape(footer))
            for role, (header, footer) in self.roles.items()
        }
        role_start, text_start, text_end = map(re.escape, self.other)
        delimiters[None] = (f"{role_start}.*?{text_start}", text_end)

        def parse_turn(turn: Column) -> Column:
            def extract_content(role: str | None) -> Column:
                return regexp_extract(
                    turn, "(?s)^{}(.*){}".format(*delimiters[role]), 1
                )

            role, body = self.unescape(
                regexp_extract(turn, f"(?s)^{role_start}(.*?){text_start}", 1)
            ), extract_content(None)
            for name, (header, _) in self.roles.items():
                role = when(turn.startswith(header), name).otherwise(role)
                body = when(turn.startswith(header), extract_content(name)).otherwise(
                    body
                )
            return struct(role.alias("role"), self.unescape(body).alias("text"))

        turn_pattern = "|".join(
            f"{header}.*?{footer}" for header, footer in delimiters.values()
        )
        return transform(
            regexp_extract_all(text, lit(f"(?s){turn_pattern}"), 0), parse_turn
        )

    def masked_text(self, text: Column, spans: Column) -> Column:
        """Concatenate the text covered by the loss spans, without separators, and unescape it."""
        substrings = transform(
            spans,
            lambda span: text.substr(
                span["start"].cast("int") + 1, (span["end"] - span["start"]).cast("int")
            ),
        )
        return self.unescape(array_join(substrings, ""))


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": ("[SYSTEM]", "[/SYSTEM]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    },
    reserved=("<s>",),
)


def _render_batch(
    batch: pa.RecordBatch, template: ChatTemplate, learn_role: str, learn_footer: bool
) -> pa.RecordBatch:
    """Render a batch by gathering all turn segments into one buffer, which backs the text column without a copy."""
    turns = batch["turns"].flatten()
    turn_offsets = ragged.lengths_to_offsets(batch["turns"].value_lengths().to_numpy())
    delimiters = [
        *((header, "", footer) for header, footer in template.roles.values()),
        template.other,
    ]
    markers = pa.array(
        [*(marker for role_markers in delimiters for marker in role_markers), ""]
    )
    sources = pa.concat_arrays(
        [
            markers,
            turns.field("label").cast(pa.string()),
            turns.field("text").cast(pa.string()),
        ]
    )

    known_roles = pa.array(template.roles, pa.string())
    role_ids = (
        pc.index_in(turns.field("role"), known_roles)
        .fill_null(len(delimiters) - 1)
        .to_numpy()
    )
    turn_indices = len(markers) + np.arange(len(turns))
    label_indices = np.where(
        role_ids == len(delimiters) - 1, turn_indices, len(markers) - 1
    )
    source_indices = np.column_stack(
        [
            3 * role_ids,
            label_indices,
            3 * role_ids + 1,
            turn_indices + len(turns),
            3 * role_ids + 2,
        ]
    ).ravel()

    source_offsets, source_bytes = ragged.from_binary(sources)
    lengths = np.diff(source_offsets)[source_indices]
    byte_offsets = ragged.lengths_to_offsets(lengths)
    output = np.frombuffer(pa.allocate_buffer(byte_offsets[-1]), np.uint8)
    for chunk in text_slices(ragged.to_binary(byte_offsets, output)):
        byte_indices = ragged.concat_ranges(
            source_offsets[source_indices[chunk]], lengths[chunk]
        )
        output[byte_offsets[chunk.start] : byte_offsets[chunk.stop]] = source_bytes[
            byte_indices
        ]

    char_offsets = ragged.lengths_to_offsets(
        pc.utf8_length(sources).to_numpy()[source_indices]
    )
    loss_turns = np.flatnonzero(pc.equal(turns.field("role"), learn_role))
    row_starts = char_offsets[
        _SEGMENTS_PER_TURN
        * turn_offsets[ragged.element_row_indices(np.diff(turn_offsets))[loss_turns]]
    ]
    content_indices = _SEGMENTS_PER_TURN * loss_turns + _CONTENT_SEGMENT_INDEX
    spans = (
        char_offsets[content_indices] - row_starts,
        char_offsets[content_indices + 1 + learn_footer] - row_starts,
    )
    return pa.record_batch(
        {
            **{name: batch[name] for name in ("conv_id", "part", "piece")},
            "text": ragged.to_binary(
                byte_offsets[_SEGMENTS_PER_TURN * turn_offsets], output
            ).view(pa.string()),
            "loss_spans": ragged.to_spans(
                np.searchsorted(loss_turns, turn_offsets), *spans
            ),
            "whole": batch["whole"],
        }
    )


def _split_oversized_parts(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add an ordered `piece` id to split parts that exceed `max_turns` due to duplicate turn numbers; 0 otherwise."""
    keyed_df = turns_df.withColumn("key", struct("conv_id", "part"))
    oversized_keys = materialise(
        keyed_df.groupBy("key").count().filter(col("count") > max_turns)
    )
    if oversized_keys.isEmpty():
        return turns_df.withColumn("piece", lit(0).cast("long"))
    # Break ties between duplicate rows by input partition id, which is stable when a task is recomputed.
    split_df = (
        keyed_df.withColumn("piece", spark_partition_id())
        .join(oversized_keys, "key", "left_semi")
        .orderBy("key", "turn", "role", "text", "piece")
        .withColumn("piece", expr(f"monotonically_increasing_id() div {max_turns}"))
    )
    return (
        keyed_df.join(oversized_keys, "key", "left_anti")
        .withColumn("piece", lit(0))
        .unionByName(split_df)
    )


def _build_unsplit_markers(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Build a marker row for each unsplit conversation. Unioning and grouping these with the turns avoids a join."""
    is_unsplit = (F.min("part") == F.max("part")) & (count("*") <= max_turns)
    conversations = turns_df.groupBy("conv_id").agg(
        F.min("part").alias("part"), is_unsplit.alias("whole")
    )
    return conversations.filter("whole").withColumn("piece", lit(0))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    learn_role: str = "assistant",
    learn_footer: bool = False,
    turns_per_part: int = 256,
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, `turn`, `role` and `text`, escaping control strings in the input.

    Returns `conv_id`, `part`, `piece`, `text`, `loss_spans` and `whole`. Loss spans are half-open code point
    ranges over the content of `learn_role` turns, including the footer if `learn_footer` is set. Each row holds at
    most `turns_per_part` turns, so long conversations are distributed across tasks. Most fit in one row, flagged
    `whole`; reconstruct the others by concatenating their text in (`part`, `piece`) order.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, and ties are broken by role, then
    text. Duplicate rows are preserved. Rows with a null `conv_id` form one conversation. Empty input returns no rows.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn_number = coalesce(col("turn").cast("long"), lit(np.iinfo(np.int64).max))
    normalised_df = turns.select(
        col("conv_id").cast("long"), turn_number.alias("turn"), role, text
    )
    normalised_df = normalised_df.withColumn("part", expr(f"turn div {turns_per_part}"))
    parts_df = (
        _split_oversized_parts(normalised_df, turns_per_part)
        .select(
            "conv_id", "part", "piece", struct("turn", "role", "text").alias("turn")
        )
        .unionByName(
            _build_unsplit_markers(normalised_df, turns_per_part),
            allowMissingColumns=True,
        )
        .groupBy("conv_id", "part", "piece")
        .agg(
            sort_array(collect_list("turn")).alias("turns"),
            (count("whole") > 0).alias("whole"),
        )
    )

    def escape_turn(turn: Column) -> Column:
        label = template.escape(turn["role"])
        content = template.escape(turn["text"])
        return struct(
            turn["role"].alias("role"), label.alias("label"), content.alias("text")
        )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _render_batch(batch, template, learn_role, learn_footer)
            for batch in batches
        )

    ship_package(turns.sparkSession)
    return parts_df.withColumn("turns", transform("turns", escape_turn)).mapInArrow(
        render_batches, _FORMATTED_SCHEMA
    )

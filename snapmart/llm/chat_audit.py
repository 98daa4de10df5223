"""Digests of formatted conversations, used to verify that a template is lossless and its loss mask is correct."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from snapmart.llm.chat import INSTRUCTION_TEMPLATE, ChatTemplate
from snapmart.llm.runtime import ship_package

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 10_000


def _hash_if_unsplit(column_name: str) -> Column:
    """Return the column's SHA-256 for an unsplit conversation, or its raw bytes for a split one."""
    content = col(column_name).cast("binary")
    return when(col("whole"), unhex(sha2(content, 256))).otherwise(content)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        n_turns += part["n_turns"]
        loss_chars += part["loss_chars"]
        formatted_chars += part["formatted_chars"]
        if part["whole"]:
            return (
                conv_id,
                n_turns,
                part["transcript"].hex(),
                loss_chars,
                part["loss"].hex(),
                formatted_chars,
            )
        turns_hash.update(part["transcript"])
        loss_hash.update(part["loss"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = chain.from_iterable(batch.to_pylist() for batch in batches)
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, lambda part: part["conv_id"])
    )
    while rows := list(islice(digests, _ROWS_PER_BATCH)):
        ids, *other_columns = zip(*rows, strict=True)
        column_names = [column.split()[0] for column in _DIGEST_SCHEMA.split(",")]
        yield pa.record_batch(
            [pa.array(ids, pa.int64()), *map(pa.array, other_columns)], column_names
        )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse the output of `format_conversations` and return one row of digests per `conv_id`.

    Each row has `n_turns`, `turns_sha256` (over each role and text, newline-terminated), `loss_chars`
    and `loss_sha256` (over the unescaped text in the loss mask), and `formatted_chars`. Single-row
    conversations are hashed before the shuffle. SHA-256 is sequential, so the rows of a split
    conversation are streamed through a single task, one batch at a time.
    """
    text = col("text")
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed_df = formatted_df.withColumn("turns", template.parse(text)).select(
        "conv_id",
        "part",
        "piece",
        "whole",
        size("turns").alias("n_turns"),
        array_join(transcript, "").alias("transcript"),
        template.masked_text(text, col("loss_spans")).alias("loss"),
        length(text).alias("formatted_chars"),
    )
    prehashed_df = parsed_df.withColumns(
        {
            "loss_chars": length("loss"),
            **{name: _hash_if_unsplit(name) for name in ("transcript", "loss")},
        }
    )
    ship_package(formatted_df.sparkSession)
    sorted_df = prehashed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return sorted_df.mapInArrow(_digest_batches, _DIGEST_SCHEMA)

"""Sequence packing: fill training sequences with documents while balancing their compute cost."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    raise_error,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from snapmart.llm import ragged
from snapmart.llm.runtime import select_ids_and_texts, map_texts, plan_blocks
from snapmart.llm.tokens import TOKENISER_SLICE_BYTES, Tokeniser

_CHUNK_SCHEMA = "doc_id long, lane long, start long, doc_tokens long, ids binary"
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"


class Placement(NamedTuple):
    """Assignment of an item's tokens `[skipped, skipped + length)` to `offset` in a sequence."""

    item: int
    skipped: int
    length: int
    sequence: int
    offset: int


def attention_cost(n_tokens: int | np.ndarray, model_width: int) -> float | np.ndarray:
    """Estimate the compute cost of a piece that attends only to itself, relative to one token's dense-layer cost.

    A transformer layer of width d takes about 24 d^2 operations per token and 4 d per pair of tokens.
    """
    return n_tokens + n_tokens * n_tokens / (6 * model_width)


def pack_balanced(
    lengths: Sequence[int], capacity: int, model_width: int
) -> list[Placement]:
    """Greedily assign items, longest first, to the lowest-cost sequence with enough free space.

    Uses the minimum number of sequences for the total token count. An item that fits in no sequence
    is split: it fills the sequence with the most free space, and the remainder is requeued by length.
    """
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]
    heapify(pending)
    space_heap = [
        (0, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))
    ]
    # Item lengths never increase, so a sequence that fits one item can stay in this heap until it is used.
    cost_heap: list[tuple[float, int, int]] = []
    placements = []
    while pending:
        negated_length, item, item_offset = heappop(pending)
        length = -negated_length
        while space_heap and space_heap[0][0] + length <= capacity:
            used, cost, sequence = heappop(space_heap)
            heappush(cost_heap, (cost, used, sequence))
        if cost_heap:
            cost, used, sequence = heappop(cost_heap)
        else:
            used, cost, sequence = heappop(space_heap)
        piece_length = min(length, capacity - used)
        placements.append(Placement(item, item_offset, piece_length, sequence, used))
        heappush(
            space_heap,
            (
                used + piece_length,
                cost + attention_cost(piece_length, model_width),
                sequence,
            ),
        )
        if piece_length < length:
            heappush(pending, (piece_length - length, item, item_offset + piece_length))
    return placements


def pack_documents(
    docs: DataFrame,
    tokeniser: Tokeniser,
    capacity: int = 2048,
    model_width: int = 2048,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` (token offset within the document), `length`,
    `doc_tokens`, `sequence_id`, `offset` in that sequence, its estimated `cost`, and its `ids` as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Documents are split into chunks of `capacity` tokens, which are hash-partitioned into pools
    covering about `pool_bytes` of text. Each pool is packed by `pack_balanced` and wastes less than
    one sequence. The result is independent of the input partitioning.

    A null or empty text yields one piece containing the end token id. Rows with a null or duplicate
    `doc_id` are packed too. Ties in chunk length are broken by id. Empty input produces empty output.
    """
    docs, num_pools = plan_blocks(select_ids_and_texts(docs), pool_bytes)

    def tokenise_and_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        offsets, ids = tokeniser.encode(batch["text"])
        doc_tokens = np.diff(offsets)
        chunk_counts = -(-doc_tokens // capacity)
        doc_indices = ragged.element_row_indices(chunk_counts)
        start = ragged.concat_ranges(0, chunk_counts) * capacity
        chunks = ragged.to_binary(
            np.append(offsets[doc_indices] + start, len(ids)), ids
        )
        doc_columns = {
            name: batch[name].take(doc_indices) for name in ("doc_id", "lane")
        }
        return pa.record_batch(
            {
                **doc_columns,
                "start": start,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": chunks,
            }
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        chunks = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
        )
        offsets, ids = ragged.from_binary(
            chunks["ids"].combine_chunks(), tokeniser.dtype
        )
        placements = sorted(
            pack_balanced(np.diff(offsets).tolist(), capacity, model_width)
        )
        chunk_indices, chunk_offsets, length, sequence, offset = np.array(placements).T
        return pa.table(
            {
                "doc_id": chunks["doc_id"].take(chunk_indices),
                "start": chunks["start"].to_numpy()[chunk_indices] + chunk_offsets,
                "length": length,
                "doc_tokens": chunks["doc_tokens"].take(chunk_indices),
                "sequence_id": sequence * num_pools + pool["pool"][0].as_py(),
                "offset": offset,
                "cost": attention_cost(length, model_width),
                "ids": ragged.to_binary(
                    ragged.lengths_to_offsets(length), ids.astype("<u4")
                ),
            }
        )

    chunks = map_texts(docs, tokenise_and_chunk, _CHUNK_SCHEMA, TOKENISER_SLICE_BYTES)
    pooled = chunks.withColumn(
        "pool", pmod(xxhash64("doc_id", "start", "ids", "lane"), lit(num_pools))
    )
    return pooled.drop("lane").groupBy("pool").applyInArrow(pack_pool, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one padded training row per `sequence_id`.

    Each row has `capacity` little-endian unsigned 32-bit `ids`, `n_tokens` (excluding padding), the
    `cost`, and the `segments` that define attention mask boundaries: each piece's `offset`,
    `length`, `doc_id` and `start`, in order. Each group has at most `capacity` pieces.

    The query fails if a sequence exceeds `capacity` tokens. Empty input produces empty output.
    """
    piece = struct("offset", "length", "doc_id", "start", "cost", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"]))
    padded_ids = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    capacity_error = raise_error(f"a sequence holds more than {capacity} tokens")
    return sequences.select(
        "sequence_id",
        when(col("n_tokens") <= capacity, padded_ids)
        .otherwise(capacity_error)
        .alias("ids"),
        "n_tokens",
        aggregate("pieces", lit(0.0), lambda acc, piece: acc + piece["cost"]).alias(
            "cost"
        ),
        transform("pieces", lambda piece: piece.dropFields("cost", "ids")).alias(
            "segments"
        ),
    )

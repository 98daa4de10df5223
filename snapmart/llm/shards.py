"""Binary token shards stored in training order, so that a trainer only needs sequential reads.

<folder>/shard-000000.bin   fixed-length sequences of little-endian token ids, no header
<folder>/index/             Parquet index with the location and checksum of each sequence
<folder>/layout.json        written last; the output is incomplete without it
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from itertools import chain, groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    spark_partition_id,
    when,
    xxhash64,
)

from snapmart.llm import ragged
from snapmart.llm.feistel import FeistelPermutation
from snapmart.llm.runtime import (
    LowDiskScratch,
    frugal_writes,
    select_ids_and_texts,
    ship_package,
    text_slices,
)
from snapmart.llm.tokens import TOKENISER_SLICE_BYTES, Tokeniser
from snapmart.sources.files import create_text_file_atomically, resolve_hadoop_path

_FRAGMENT_SCHEMA = "slot long, position long, ids binary"
_INDEX_SCHEMA = "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, crc32 long"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to map between sequences and slots (positions in training order)."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    pad_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        return FeistelPermutation(self.sequences, self.key)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a folder, mapping Hadoop's `s3a` scheme to `s3`."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))


def _shard_path(root: str, shard_id: int) -> str:
    return f"{root}/shard-{shard_id:06d}.bin"


def _build_token_stream(
    docs: DataFrame, tokeniser: Tokeniser, row_length: int
) -> DataFrame:
    """Tokenise documents in id order into rows of `length` token ids at offset `start` of partition `part`."""

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            for row_slice in text_slices(batch["text"], TOKENISER_SLICE_BYTES):
                _, ids = tokeniser.encode(batch["text"][row_slice])
                offsets = np.append(np.arange(0, len(ids), row_length), len(ids))
                partition_ids = np.full(len(offsets) - 1, batch["part"][0].as_py())
                columns = [
                    partition_ids,
                    token_offset + offsets[:-1],
                    np.diff(offsets),
                    ragged.to_binary(offsets, ids),
                ]
                yield pa.record_batch(columns, ["part", "start", "length", "ids"])
                token_offset += len(ids)

    ship_package(docs.sparkSession)
    sorted_df = (
        select_ids_and_texts(docs)
        .orderBy("doc_id", xxhash64("text"))
        .withColumn("part", spark_partition_id())
    )
    return sorted_df.mapInArrow(
        tokenise_partition, "part long, start long, length long, ids binary"
    )


def _with_positions(stream_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with their global `position`, and the token total. Collects only one count per partition."""
    counts = (
        stream_df.groupBy("part")
        .agg(F.sum("length").alias("tokens"))
        .toArrow()
        .sort_by("part")
    )
    offsets = ragged.lengths_to_offsets(counts["tokens"].to_numpy())
    offsets_df = stream_df.sparkSession.createDataFrame(
        pa.table({"part": counts["part"], "base": offsets[:-1]})
    )
    result_df = stream_df.join(broadcast(offsets_df), "part").select(
        (col("base") + col("start")).alias("position"), "ids"
    )
    return result_df, int(offsets[-1])


def _split_into_fragments(
    stream_df: DataFrame, layout: ShardLayout, shards: range
) -> DataFrame:
    """Split rows at sequence boundaries and keep the fragments that belong to the given shards."""
    seq_len = layout.sequence_length

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, ids = ragged.from_binary(batch["ids"], np.dtype(layout.dtype))
            starts = batch["position"].to_numpy()
            seq_counts = (
                (starts + np.diff(offsets) - 1) // seq_len - starts // seq_len + 1
            )
            row_idx = ragged.element_row_indices(seq_counts)
            seq_ids = ragged.concat_ranges(starts // seq_len, seq_counts)
            positions = np.maximum(seq_ids * seq_len, starts[row_idx])
            token_bytes = ragged.to_binary(
                np.append(offsets[row_idx] + positions - starts[row_idx], len(ids)), ids
            )
            slots = layout.order.forward(seq_ids)
            shard_ids = slots // layout.sequences_per_shard
            fragments = pa.record_batch(
                {"slot": slots, "position": positions, "ids": token_bytes}
            )
            yield fragments.filter(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )

    return stream_df.mapInArrow(split_partition, _FRAGMENT_SCHEMA)


def _write_shards(
    fragments_df: DataFrame, layout: ShardLayout, shards: range, folder: str
) -> DataFrame:
    """Write one file per shard and return the index. Task retries are idempotent: they rewrite the same bytes."""
    padding = np.full(layout.sequence_length, layout.pad_id, layout.dtype)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(folder)
        temp_path = f"{root}/.{uuid4().hex}.draft"
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        index_entries = []
        with file_system.open_output_stream(temp_path) as file:
            for slot, fragments in groupby(rows, lambda row: row["slot"]):
                token_bytes = b"".join(fragment["ids"] for fragment in fragments)
                n_tokens = len(token_bytes) // padding.itemsize
                record = token_bytes + padding[n_tokens:].tobytes()
                file.write(record)
                index_entries.append((slot, n_tokens, zlib.crc32(record)))
        slots, token_counts, checksums = np.array(index_entries).T
        shard_ids, row_idx = np.divmod(slots, layout.sequences_per_shard)
        file_system.move(temp_path, _shard_path(root, shard_ids[0]))
        columns = [
            slots,
            layout.order.inverse(slots),
            shard_ids,
            row_idx * layout.stride,
            token_counts,
            checksums,
        ]
        yield pa.record_batch(
            columns,
            ["slot", "sequence_id", "shard", "byte_offset", "n_tokens", "crc32"],
        )

    # Slots are contiguous, so partition bounds are known without the sampling pass of `repartitionByRange`.
    partition_id = (expr(f"slot div {layout.sequences_per_shard}") - shards.start).cast(
        "int"
    )
    sorted_df = fragments_df.repartitionById(
        len(shards), partition_id
    ).sortWithinPartitions("slot", "position")
    return sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA)


def _write_stream(
    stream_df: DataFrame, folder: str, base_layout: ShardLayout, passes: int
) -> DataFrame:
    """Write rows with the `_build_token_stream` schema as shards, filling in the token count of `base_layout`."""
    if min(base_layout.sequence_length, base_layout.sequences_per_shard, passes) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and passes must be at least 1"
        )
    spark = stream_df.sparkSession
    file_system, output_path = resolve_hadoop_path(spark, folder)
    if file_system.exists(output_path):
        raise FileExistsError(folder)
    file_system.mkdirs(output_path.suffix("/index"))
    output_uri = file_system.makeQualified(output_path).toUri().toASCIIString()
    ship_package(spark)
    with LowDiskScratch(spark) as scratch, frugal_writes(spark):
        positioned_df, total_tokens = _with_positions(scratch.save(stream_df))
        layout = replace(base_layout, tokens=total_tokens)
        shards_per_pass = max(1, -(-layout.shards // passes))
        for first_shard in range(0, layout.shards, shards_per_pass):
            shards = range(
                first_shard, min(first_shard + shards_per_pass, layout.shards)
            )
            index_df = _write_shards(
                _split_into_fragments(positioned_df, layout, shards),
                layout,
                shards,
                output_uri,
            )
            index_df.write.mode("append").parquet(f"{folder}/index")
    create_text_file_atomically(
        spark, f"{folder}/layout.json", json.dumps(asdict(layout), indent=1)
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokeniser: Tokeniser,
    key: int = 0,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    passes: int = 3,
) -> DataFrame:
    """Write the documents to a new folder as shuffled sequences of token ids, and return the index.

    Token ids are concatenated in `doc_id` order and split into sequences; the last is padded with
    the end-of-document id. Sequence `i` is written to slot `FeistelPermutation(n, key).forward(i)`.
    The output bytes depend only on the input rows and the arguments. Shards are written in
    `passes` batches, so shuffle files hold only one batch's tokens at a time.

    The index has one row per sequence: `slot`, `sequence_id` (its position before shuffling),
    `shard`, `byte_offset`, `n_tokens` (excluding padding), and the `crc32` of its bytes.

    A null or empty text produces only the end-of-document id. No rows are dropped: null ids sort
    first, and duplicate ids are ordered by text hash. Empty input produces a layout with no shards.
    """
    base_layout = ShardLayout(
        0,
        sequence_length,
        sequences_per_shard,
        tokeniser.dtype.str,
        tokeniser.end_id,
        key,
    )
    return _write_stream(
        _build_token_stream(docs, tokeniser, sequence_length),
        folder,
        base_layout,
        passes,
    )


def write_sequence_shards(
    sequences_df: DataFrame,
    folder: str,
    pad_id: int,
    key: int = 0,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    passes: int = 3,
) -> DataFrame:
    """Like `write_training_shards`, but for already packed and padded rows of `sequence_id` and 32-bit `ids`.

    In the index, `sequence_id` is the row's rank by input `sequence_id`, and `n_tokens` includes padding.
    Null sequence ids sort first, ties are broken by content, and duplicates are kept. A row whose `ids`
    are null or the wrong length raises an error, because it would misalign all subsequent rows.
    """
    base_layout = ShardLayout(
        0, sequence_length, sequences_per_shard, "<u4", pad_id, key
    )
    length_error = raise_error(f"every sequence must hold {sequence_length} ids")
    partition_row_idx = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("long"), 33
    )
    stream_df = sequences_df.orderBy("sequence_id", "ids").select(
        spark_partition_id().cast("long").alias("part"),
        (partition_row_idx * sequence_length).alias("start"),
        lit(sequence_length).alias("length"),
        when(length("ids") == base_layout.stride, col("ids"))
        .otherwise(length_error)
        .alias("ids"),
    )
    return _write_stream(stream_df, folder, base_layout, passes)


def read_layout(folder: str) -> ShardLayout:
    file_system, root = _resolve_filesystem(folder)
    with file_system.open_input_stream(f"{root}/layout.json") as file:
        return ShardLayout(**json.loads(file.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in training order, without Spark. Resuming at `first_slot` costs one seek.

    Raises `OSError` if a shard has the wrong size, since continuing would misalign every later sequence.
    """
    layout = read_layout(folder)
    file_system, root = _resolve_filesystem(folder)
    first_shard, first_row = divmod(
        min(first_slot, layout.sequences), layout.sequences_per_shard
    )
    for shard_id in range(first_shard, layout.shards):
        with file_system.open_input_file(_shard_path(root, shard_id)) as file:
            seq_count = min(
                layout.sequences_per_shard,
                layout.sequences - shard_id * layout.sequences_per_shard,
            )
            if file.size() != seq_count * layout.stride:
                raise OSError(
                    f"shard {shard_id} has {file.size()} bytes instead of {seq_count * layout.stride}"
                )
            file.seek(first_row * layout.stride if shard_id == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.dtype, layout.sequence_length)

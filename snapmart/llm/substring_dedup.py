"""Substring deduplication: remove passages that already occur in an earlier document.

Documents are hash-partitioned into blocks, which exchange two rounds of messages (see `name_exchange`):

1. *Find candidates.* Each block sends the recompression symbols that anchor its windows, and receives
   those that occur in at least two documents. Windows with any other anchor can't be duplicates.
2. *Verify.* Each block sends a fingerprint of the words in each candidate window, and receives
   the first document that contains them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from snapmart.llm import ragged
from snapmart.llm.name_exchange import (
    OCCURRENCE_MESSAGE_SCHEMA,
    NAME_MESSAGE_SCHEMA,
    select_first_and_last_occurrences,
    find_first_occurrences,
    build_messages,
    find_shared_names,
)
from snapmart.llm.recompression import select_anchors
from snapmart.llm.runtime import (
    SLICE_BYTES,
    select_ids_and_texts,
    plan_blocks,
    ship_package,
)
from snapmart.llm.words import Words, mix64

_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


class _Block:
    """A block of documents sorted by id, with their words and each window's start position and document id."""

    def __init__(self, table: pa.Table, width: int) -> None:
        self.number = table["block"][0].as_py()
        self.rows = table.sort_by("doc_id")
        self.words = Words(self.rows["text"].combine_chunks())
        window_counts = np.maximum(self.words.counts - width + 1, 0)
        self.windows = ragged.concat_ranges(self.words.bounds[:-1], window_counts)
        self.docs = np.repeat(
            self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(),
            window_counts,
        )


def _remove_repeated_windows(
    block: _Block, window_starts: np.ndarray, width: int
) -> pa.Table:
    """Remove the words covered by the windows at `window_starts`, which must be in ascending order."""
    words = block.words
    doc_idx = np.searchsorted(words.bounds, window_starts, side="right") - 1
    is_span_start = ragged.run_start_mask(doc_idx)
    is_span_start[1:] |= np.diff(window_starts) > width
    starts = window_starts[is_span_start]
    ends = window_starts[np.roll(is_span_start, -1)] + width
    doc_idx = doc_idx[is_span_start]
    keep_mask = np.ones(len(words), bool)
    keep_mask[ragged.concat_ranges(starts, ends - starts)] = False
    offsets = np.searchsorted(doc_idx, np.arange(len(words.bounds)))
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "text": words.join(keep_mask),
            "n_words": words.counts,
            "n_removed": np.diff(ragged.lengths_to_offsets(ends - starts)[offsets]),
            "removed": ragged.to_spans(
                offsets, starts - words.bounds[doc_idx], ends - words.bounds[doc_idx]
            ),
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 50,
    block_bytes: int = SLICE_BYTES,
    fan_in: int = 500_000,
) -> DataFrame:
    """Remove every word in a window of `width` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against
    the original input, and duplicates within one document are kept. There are no false negatives. A
    false positive requires a 64-bit fingerprint collision within one bucket, whose size doesn't
    grow with the corpus: about once in 10^14 verified windows.

    Returns one row per input row with `doc_id`, `text` (the remaining words joined by single spaces),
    `n_words`, `n_removed` and `removed` (half-open spans of word positions).

    A null text has no words. Rows with the same id are not deduplicated against each other, and null
    ids sort last. Empty input gives empty output. A task holds `block_bytes` of text plus the longest
    text, or the messages from `fan_in` blocks to one bucket; neither setting changes the result.
    """
    if width < 1 or fan_in < 2:
        raise ValueError(
            "a window needs at least one word, and fan_in must be at least 2"
        )
    docs, block_count = plan_blocks(select_ids_and_texts(docs), block_bytes)
    # A block's messages are much smaller than its text, so fewer buckets than blocks are needed.
    bucket_count = np.uint64(block_count // 4 + 1)

    def build_anchor_messages(table: pa.Table) -> pa.Table:
        block = _Block(table, width)
        anchors = select_anchors(block.words, block.windows, width)
        is_run_start = ragged.run_start_mask(anchors) | ragged.run_start_mask(
            block.docs
        )
        anchors = anchors[is_run_start][
            select_first_and_last_occurrences(
                anchors[is_run_start], block.docs[is_run_start]
            )
        ]
        return build_messages(block.number, anchors % bucket_count, names=anchors)

    def build_window_messages(table: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        block = _Block(table, width)
        anchors = select_anchors(block.words, block.windows, width)
        is_candidate = pc.is_in(
            anchors.view(np.int64), pc.list_flatten(shared_anchors["names"])
        ).to_numpy(zero_copy_only=False)
        starts = block.windows[is_candidate]
        doc_ids = block.docs[is_candidate]
        fingerprints = block.words.fingerprints(starts, starts + width)
        selected = select_first_and_last_occurrences(fingerprints, doc_ids)
        buckets = mix64(fingerprints ^ anchors[is_candidate])[selected] % bucket_count
        return build_messages(
            block.number, buckets, names=fingerprints[selected], docs=doc_ids[selected]
        )

    def deduplicate_block(table: pa.Table, first_occurrences: pa.Table) -> pa.Table:
        block = _Block(table, width)
        fingerprints = block.words.fingerprints(
            block.windows, block.windows + width
        ).view(np.int64)
        match_idx = pc.index_in(
            fingerprints, pc.list_flatten(first_occurrences["names"])
        )
        is_duplicate = pc.less(
            pc.list_flatten(first_occurrences["docs"]).take(match_idx), block.docs
        ).fill_null(False)
        return _remove_repeated_windows(
            block, block.windows[is_duplicate.to_numpy()], width
        )

    ship_package(docs.sparkSession)
    block_id = pmod(xxhash64("doc_id", "text", "lane"), lit(block_count))
    blocks = docs.withColumn("block", block_id).drop("lane").groupBy("block")
    shared_anchors_df = find_shared_names(
        blocks.applyInArrow(build_anchor_messages, NAME_MESSAGE_SCHEMA),
        block_count,
        fan_in,
    )
    messages_df = blocks.cogroup(shared_anchors_df.groupBy("sender")).applyInArrow(
        build_window_messages, OCCURRENCE_MESSAGE_SCHEMA
    )
    first_occurrences_df = find_first_occurrences(messages_df, block_count, fan_in)
    return blocks.cogroup(first_occurrences_df.groupBy("sender")).applyInArrow(
        deduplicate_block, _RESULT_SCHEMA
    )

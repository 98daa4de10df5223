"""Message exchange for finding the 64-bit hashes ("names") shared between blocks of documents.

Each block sends its names to buckets as messages (`posts`): one row per bucket with the `sender`,
an array of `names` and, optionally, the `docs` that contain them. Each bucket compares the messages
it receives and replies to each sender with the entries relevant to that sender. Packing names into
arrays keeps the shuffles at about eight bytes per name.

A sender emits each name at most twice, regardless of its frequency. With more than `fan_in` senders,
messages are first pre-aggregated by groups of senders ("lanes"), so even a hot key that occurs in
every block cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapmart.llm import ragged

NAME_MESSAGE_SCHEMA = "bucket long, sender long, names array<long>"
OCCURRENCE_MESSAGE_SCHEMA = f"{NAME_MESSAGE_SCHEMA}, docs array<long>"


def select_first_and_last_occurrences(
    names: np.ndarray, docs: np.ndarray
) -> np.ndarray:
    """Return the indices of each name's first occurrence and, if in another document, its last. `docs` must be sorted."""
    order = np.argsort(names)
    starts = np.flatnonzero(ragged.run_start_mask(names[order]))
    first = np.minimum.reduceat(order, starts)
    last = np.maximum.reduceat(order, starts)
    return np.sort(np.concatenate([first, last[docs[last] != docs[first]]]))


def build_messages(sender: int, buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Group entries into one message row per bucket."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(ragged.run_start_mask(buckets[order]))
    offsets = np.append(starts, len(order))
    routing_keys = {
        "bucket": buckets[order[starts]].astype(np.int64),
        "sender": np.full(len(starts), sender),
    }
    payload = {
        name: ragged.to_lists(offsets, values[order].view(np.int64))
        for name, values in columns.items()
    }
    return pa.table(routing_keys | payload)


def _flatten_entries(posts: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(posts[column]).to_numpy()


def _build_replies(
    posts: pa.Table, mask: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build replies to the senders of the entries selected by `mask`. Each column has one value per selected entry."""
    offsets = ragged.lengths_to_offsets(mask)[
        ragged.lengths_to_offsets(pc.list_value_length(posts["names"]).to_numpy())
    ]
    payload = {
        name: ragged.to_lists(offsets, values) for name, values in columns.items()
    }
    return pa.table(
        {"bucket": posts["bucket"], "sender": posts["sender"], **payload}
    ).filter(np.diff(offsets) > 0)


def _reply_with_shared_names(posts: pa.Table) -> pa.Table:
    names = _flatten_entries(posts, "names")
    _, group_ids, counts = np.unique(names, return_inverse=True, return_counts=True)
    is_shared = counts[group_ids] > 1
    return _build_replies(posts, is_shared, names=names[is_shared])


def _reply_with_first_occurrences(posts: pa.Table) -> pa.Table:
    names = _flatten_entries(posts, "names")
    docs = _flatten_entries(posts, "docs")
    unique_names, group_ids = np.unique(names, return_inverse=True)
    first_docs = np.full(len(unique_names), np.iinfo(np.int64).max)
    np.minimum.at(first_docs, group_ids, docs)
    is_repeat = first_docs[group_ids] < docs
    return _build_replies(
        posts, is_repeat, names=names[is_repeat], docs=first_docs[group_ids][is_repeat]
    )


def _merge_lane_messages(posts: pa.Table) -> pa.Table:
    """Merge a lane's messages for one bucket into a single message with the lane as its sender."""
    columns = {
        name: _flatten_entries(posts, name)
        for name in ("names", "docs")
        if name in posts.column_names
    }
    docs = columns.get("docs", np.arange(len(columns["names"])))
    order = np.argsort(docs)
    selected = order[
        select_first_and_last_occurrences(columns["names"][order], docs[order])
    ]
    buckets = np.full(len(selected), posts["bucket"][0].as_py())
    return build_messages(
        posts["lane"][0].as_py(),
        buckets,
        **{name: values[selected] for name, values in columns.items()},
    )


def _forward_replies(posts: pa.Table, replies: pa.Table) -> pa.Table:
    """Forward each entry in a lane's reply to the original senders of that name."""
    reply_columns = {
        name: _flatten_entries(replies, name)
        for name in ("names", "docs")
        if name in replies.column_names
    }
    indices = (
        pc.index_in(_flatten_entries(posts, "names"), pa.array(reply_columns["names"]))
        .fill_null(-1)
        .to_numpy()
    )
    return _build_replies(
        posts,
        indices >= 0,
        **{
            name: values[indices[indices >= 0]]
            for name, values in reply_columns.items()
        },
    )


def _exchange_messages(
    posts: DataFrame,
    reply_fn: Callable[[pa.Table], pa.Table],
    num_senders: int,
    fan_in: int,
) -> DataFrame:
    if num_senders <= fan_in:
        return posts.groupBy("bucket").applyInArrow(reply_fn, posts.schema)
    lanes = posts.withColumn("lane", expr(f"sender div {fan_in}")).groupBy(
        "bucket", "lane"
    )
    replies = _exchange_messages(
        lanes.applyInArrow(_merge_lane_messages, posts.schema),
        reply_fn,
        -(-num_senders // fan_in),
        fan_in,
    )
    return lanes.cogroup(replies.groupBy("bucket", "sender")).applyInArrow(
        _forward_replies, posts.schema
    )


def find_shared_names(posts: DataFrame, num_senders: int, fan_in: int) -> DataFrame:
    """Return each sender's names that were sent more than once overall. `posts` uses `NAME_MESSAGE_SCHEMA`."""
    return _exchange_messages(posts, _reply_with_shared_names, num_senders, fan_in)


def find_first_occurrences(
    posts: DataFrame, num_senders: int, fan_in: int
) -> DataFrame:
    """Return, per sender, the earliest document containing each name that it sent for a later document.

    `posts` uses `OCCURRENCE_MESSAGE_SCHEMA`. Replies may also include the sender's other names.
    """
    return _exchange_messages(posts, _reply_with_first_occurrences, num_senders, fan_in)

"""Fixed-size hashes of wide values, so that comparisons shuffle 32 bytes instead of full payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, unhex


def fingerprint(*columns: Column | str) -> Column:
    """Return a non-null, order-sensitive SHA-256 hash of the full column values. Null and '' hash differently."""
    string_columns = [
        (col(column) if isinstance(column, str) else column).cast("string")
        for column in columns
    ]
    digests = [coalesce(sha2(column, 256), lit("-")) for column in string_columns]
    # Without the coalesce, Spark infers a nullable result and computes the hash again for the null check before a join.
    return coalesce(unhex(sha2(concat(*digests), 256)), lit(b""))

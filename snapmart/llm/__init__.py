"""Text preprocessing for language-model training: filtering, deduplication, mixing, packing and sharding.

Operators take a DataFrame of documents with `doc_id` and `text` columns and ignore any columns
they don't reference. `queries` applies each operator to a directory of tables. Nothing else in snapmart
depends on this package.
"""

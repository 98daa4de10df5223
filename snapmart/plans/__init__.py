"""Warehouse jobs and reports.

Functions that take `(spark, folder)` are entry points. `folder` is a warehouse, or any folder with
one `<table>.parquet` per table, and is treated as read-only: entry points that write use a new
warehouse in scratch space. To persist the tables, call the underlying job with your own `Warehouse`.
"""

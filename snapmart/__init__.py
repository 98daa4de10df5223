"""A curriculum warehouse on Spark that builds version logs, detail tables and dashboards from JSON snapshots."""

__version__ = "0.1.0"

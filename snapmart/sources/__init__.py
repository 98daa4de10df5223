"""Data sources and sinks: table folders, landed API responses, the warehouse and scratch storage."""

"""Loader for the DuckDB reference queries, the `.sql` files that define each report's expected output.

Each file sits next to its report and is written for clarity, with plain windows and joins. The
queries never run on the cluster; the tests compare the Spark jobs' results against them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_UNNESTED_VIEWS = _PACKAGE / "sources" / "unnested_views.sql"


def load_duckdb_statements(folder: Path = _PACKAGE / "plans") -> dict[str, str]:
    """Map the stem of each `.sql` file under `folder` to a single statement over views of the stored tables."""
    views_sql = _UNNESTED_VIEWS.read_text(encoding="utf-8")
    return {
        file.stem: f"{views_sql}\nSELECT * FROM (\n{file.read_text(encoding='utf-8')})"
        for file in sorted(folder.rglob("*.sql"))
    }

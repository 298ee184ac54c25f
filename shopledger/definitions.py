"""Reference SQL (DuckDB dialect) that defines each job's expected output from the source tables.

Queries live next to the jobs in ``sql/<job>.sql`` and may use the shared CTEs in ``terms.sql``.
They favour readability over speed. Jobs never run them; the tests compare each job with its query.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs so the query can run standalone."""
    shared_ctes = (_PACKAGE / "terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"


def load_sql_definitions() -> dict[str, str]:
    """Load the available reference queries, including the shared CTEs, keyed by job name."""
    paths = [
        path
        for subdir in ("plans", "streaming")
        for path in sorted(_PACKAGE.glob(f"{subdir}/sql/*.sql"))
    ]
    return {
        path.stem: with_shared_ctes(path.read_text(encoding="utf-8")) for path in paths
    }

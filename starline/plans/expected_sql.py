"""Expected-result SQL for some jobs, kept as ``<job>.sql`` beside the job code.

Each file states what its job returns as one query over the input tables
(registered as views under their table names) in the DuckDB dialect. The
tests run both and compare the results; jobs whose output carries
partition-dependent surrogate ids have none.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

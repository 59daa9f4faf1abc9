"""Reference SQL implementations of the jobs.

Each package stores its queries in ``sql/<job>.sql``. They target DuckDB, favor clarity over scalability,
and read from views named after the source tables. The tests validate the Spark jobs against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    }


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL implementation."""
    return list(_load_sql_statements())


def _resolve_dependencies(job_name: str) -> list[str]:
    """Return the job's transitive ``-- uses:`` dependencies in topological order, followed by the job itself."""
    direct_deps = " ".join(
        _USES_PATTERN.findall(_load_sql_statements()[job_name])
    ).split()
    return list(
        dict.fromkeys(
            [
                *(name for dep in direct_deps for name in _resolve_dependencies(dep)),
                job_name,
            ]
        )
    )


def prepend_study_terms(query: str) -> str:
    """Prepend the shared definitions in ``study_terms.sql`` to a SELECT query to make it self-contained."""
    return f"{(_PACKAGE_DIR / 'study_terms.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"


def build_job_sql(job_name: str) -> str:
    """Build a self-contained query for the job, including the shared definitions and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{job} AS (\n{_load_sql_statements()[job]})"
        for job in _resolve_dependencies(job_name)
    )
    return prepend_study_terms(f"WITH {ctes}\nSELECT * FROM {job_name}")

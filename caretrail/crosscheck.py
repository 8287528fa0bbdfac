"""Reference DuckDB queries for cross-checking job output against a second engine.

Each query is named after its job and stored in the ``sql`` directory next to it. Queries read the
source tables as views and may use the shared definitions in ``plans/sql``.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
SHARED_DEFINITIONS_PATH = PACKAGE_DIR / "plans" / "sql" / "shared_definitions.sql"


def list_crosscheck_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        path.stem
        for path in PACKAGE_DIR.glob("*/sql/*.sql")
        if path != SHARED_DEFINITIONS_PATH
    )


def build_crosscheck_sql(job: str) -> str:
    """Build a self-contained query that reproduces the job's output with default arguments."""
    (path,) = PACKAGE_DIR.glob(f"*/sql/{job}.sql")
    shared_sql, job_sql = (
        file.read_text(encoding="utf-8") for file in (SHARED_DEFINITIONS_PATH, path)
    )
    return f"{shared_sql}\nSELECT * FROM (\n{job_sql})"

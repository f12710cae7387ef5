"""Reference queries in DuckDB SQL that define the expected output of the jobs.

The queries are written for clarity rather than scale. Each is in the ``sql`` folder next to its
job, reads the input tables by name, and may use the common table expressions in ``_shared.sql``.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_SQL_FILE = "_shared.sql"


def sql_definitions() -> dict[str, str]:
    """Return the full reference query for each job that has one, keyed by job name."""
    batch_dir, streaming_dir = (
        files("tillwatch") / package / "sql" for package in ("plans", "streaming")
    )
    shared_ctes = (batch_dir / _SHARED_SQL_FILE).read_text()
    return {
        file.name.removesuffix(
            ".sql"
        ): f"{shared_ctes}SELECT * FROM (\n{file.read_text()})"
        for file in sorted(
            [*batch_dir.iterdir(), *streaming_dir.iterdir()], key=lambda file: file.name
        )
        if file.name.endswith(".sql") and file.name != _SHARED_SQL_FILE
    }

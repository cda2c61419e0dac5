"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` reads the input tables as views under their table names and
returns the rows the job must return. They serve as independent checks of the Spark
plans; they are not used to run the jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

# Report SQL that reads a ``postings`` view (the rows of build_entity_postings) besides
# the input tables.
POSTINGS_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql_over_postings")


def _load(folder: str) -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(folder)):
        if name.endswith(".sql"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name, over the input tables."""
    return _load(SQL_DIR)


def postings_reference_sql() -> dict[str, str]:
    """Reference SQL by job name, over the postings and the input tables."""
    return _load(POSTINGS_SQL_DIR)

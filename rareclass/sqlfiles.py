"""SQL twins of the queries, as ``.sql`` files beside the code that computes them.

Each file is DuckDB SQL over the tables registered as views under their names; it states
what the query of the same name returns and serves as an independent check of the Spark
job.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict:
    """``{query name: SQL text}`` for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.glob("*/*.sql"))}


def sql_text(name: str) -> str:
    return sql_files()[name]

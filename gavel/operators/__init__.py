"""DataFrame -> DataFrame steps of the tracker."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns, over tables named as stored.

    Used by the tests to check the Spark jobs against an independent engine.
    """
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

"""Named queries over the flight and weather tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and composes the operators. Some queries
have a reference SQL statement, stored beside the code as a ``.sql`` file,
that states the same result for a second engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL stored as ``sql/{name}.sql`` beside the queries."""
    return (_HERE / "sql" / f"{name}.sql").read_text()

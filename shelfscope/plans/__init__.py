"""Query plans over a data folder.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
input tables from ``data_dir`` and returns its result lazily. Where a result
can be stated in plain SQL, a ``<query>.sql`` file beside the module gives
that statement (DuckDB dialect, over views named like the input tables); the
tests compare both.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The SQL statement of query ``name``. Where it names another query in braces, that one's rows are read."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return re.sub(r"\{([a-z_]{2,})\}", lambda used: f"({reference_sql(used[1])}\n)", fh.read())


def has_reference_sql(name: str) -> bool:
    return os.path.exists(os.path.join(_HERE, f"{name}.sql"))

"""SQL statements, runnable by DuckDB over the raw tables registered as views
under their names, that state exactly what some jobs return.

They are independent definitions used to check the Spark jobs; the jobs
never run them. Each statement is a ``.sql`` file in this folder.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def sql_text(name: str) -> str:
    """The text of ``{name}.sql`` in this folder."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()

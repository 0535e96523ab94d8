"""Text re-encoding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_as_latin1(text: Column) -> Column:
    """Read the UTF-8 bytes of a text as Latin-1 characters ('Fête' -> 'FÃªte')."""
    return F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")

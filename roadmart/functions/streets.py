"""Splitting of collision location text into road name and cross streets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "00 - Unknown"

# Connector tokens deleted from location text, case-sensitively.
REMOVED_TOKENS = ["TO BE DETERMINED", "@", "&", "btwn"]

# Street suffixes that end a street phrase, in order of preference.
STREET_SUFFIXES = ["road", "rd", "ave", "way", "cres", "st", "dr", "pvt", "private", "pkwy", "parkway", "ramp"]

# Shortest piece ending in a blank followed by a suffix; no word boundary, so
# 'st' inside 'stonebridge' also ends a piece.
STREET_PIECE = ".*? (?:" + "|".join(STREET_SUFFIXES) + ")"


def street_pieces(location: Column) -> Column:
    """Array of successive street phrases found in a location text."""
    text = location
    for token in REMOVED_TOKENS:
        text = F.replace(text, F.lit(token), F.lit(""))
    text = F.lower(F.replace(text, F.lit("/"), F.lit(" ")))
    return F.regexp_extract_all(text, F.lit(STREET_PIECE), F.lit(0))


def parse_streets(location: Column) -> dict[str, Column]:
    """road_name, intersection1 and intersection2 columns for a location text.

    Missing road_name or intersection1 become '00 - Unknown'; a missing
    intersection2 is NULL. Inner blanks of a piece are kept.
    """
    pieces = street_pieces(location)
    return {
        "road_name": F.coalesce(F.trim(F.get(pieces, 0)), F.lit(UNKNOWN)),
        "intersection1": F.coalesce(F.trim(F.get(pieces, 1)), F.lit(UNKNOWN)),
        "intersection2": F.trim(F.get(pieces, 2)),
    }

"""String column expressions. Whitespace always means Unicode White_Space, which Spark's `trim` does not cover."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array<string> literal. Unlike `lit`, it keeps its type when empty and needs only one JVM call."""
    return F.parse_json(F.lit(json.dumps(list(values)))).cast("array<string>")


def trim(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def words(text: Column | str) -> Column:
    """Split text on whitespace. Return an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?U)\S+"), 0)


def name_key(name: Column | str) -> Column:
    """Normalize a name into a match key by trimming and lowercasing it."""
    return F.lower(trim(name))


def split_joined_faces(name: Column | str) -> Column:
    """Restore the separator between concatenated face names: 'DuskDawn' becomes 'Dusk // Dawn'."""
    return F.regexp_replace(name, "(?<=[a-z])(?=[A-Z])", " // ")


def normalize_separators(name: Column | str) -> Column:
    """Collapse consecutive slashes and whitespace into a single space."""
    return F.regexp_replace(name, r"(?U)[/\s]+", " ")


def join_with_commas(values: Column | str) -> Column:
    """Join an array into a comma-separated string. Return an empty string for null."""
    return F.concat_ws(",", values)


def head(text: Column) -> Column:
    """Return the text before the first space, or the whole string if there is no space."""
    return F.substring_index(text, " ", 1)


def after_first_space(text: Column) -> Column:
    """Return the text after the first space, or null if there is no space."""
    return F.get(F.split(text, " ", 2), 1)


def integer(text: Column) -> Column:
    """Parse a string of one to nine ASCII digits as an integer. Return null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))

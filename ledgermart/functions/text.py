"""Normalize and truncate strings, and reference columns whose names need escaping."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CITY = "(not set)"

_VERSION = r"^\d{1,9}\.\d{1,9}\.\d{1,9}"


def column_named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null, since CSV has no other way to represent a missing value."""
    return F.when(text != "", text)


def truncate_text(text: Column, max_length: int) -> Column:
    """Limit text to `max_length` code points, ending with "..." if truncated."""
    truncated = F.concat(F.substring(text, 1, max_length - 3), F.lit("..."))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def base_language(tag: Column) -> Column:
    """Extract the language code from a locale tag: en_US and EN-us both return en."""
    return _lower_ascii(empty_as_null(F.regexp_extract(F.trim(tag), r"^[^_-]*", 0)))


def city_key(city: Column) -> Column:
    """Return the trimmed, lowercased city name, or null if the city is unknown."""
    name = _lower_ascii(F.trim(city))
    return F.when(~name.isin("", UNKNOWN_CITY), name)


def version_numbers(version: Column) -> Column:
    """Parse major, minor and patch numbers, ignoring any suffix: 2.10.0-beta returns [2, 10, 0]."""
    version_core = F.regexp_substr(F.trim(version), F.lit(rf"{_VERSION}(?!\d)"))
    return F.split(version_core, r"\.").cast("array<int>")


def is_release(version: Column) -> Column:
    """Check whether a version is exactly major.minor.patch, with no suffix such as -beta."""
    return version.rlike(rf"{_VERSION}\z")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)

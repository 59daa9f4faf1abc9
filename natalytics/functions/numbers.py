"""Parse numbers from free-text chart entries without raising on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalytics.functions.columns import ColumnOrName, as_column

# Stricter than a cast, which would also accept '1e2', tabs and non-ASCII digits.
_NUMBER_PATTERN = r" *[+-]?[0-9]{1,9}(?:\.[0-9]{1,6})? *"


def is_number(text: ColumnOrName) -> Column:
    """Check whether the text is a number with up to nine integer digits and six decimal places.

    A leading sign and surrounding spaces are allowed.
    """
    return as_column(text).rlike(rf"\A{_NUMBER_PATTERN}\z")


def is_number_pair(text: ColumnOrName) -> Column:
    """Check whether the text is two numbers separated by '/'."""
    return as_column(text).rlike(rf"\A{_NUMBER_PATTERN}/{_NUMBER_PATTERN}\z")


def number(text: ColumnOrName) -> Column:
    """Parse the text as an exact ``decimal(18,6)``, returning null if it is not a valid number."""
    return F.when(is_number(text), as_column(text).try_cast("decimal(18,6)"))


def whole_number(text: ColumnOrName) -> Column:
    """Parse the text as a number and round it to the nearest integer, with ties rounded away from zero."""
    return F.when(is_number(text), as_column(text).try_cast("decimal(10,0)")).cast(
        "int"
    )


def split_pair(text: ColumnOrName, separator: str = "/") -> tuple[Column, Column]:
    """Split text such as '120/80' at the first separator. Both parts are null if the separator is missing."""
    text = as_column(text)
    has_separator = text.contains(separator)
    suffix = F.substr(text, F.instr(text, separator) + len(separator))
    return F.when(has_separator, F.substring_index(text, separator, 1)), F.when(
        has_separator, suffix
    )

"""String expressions. All case and whitespace handling is ASCII-only."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return F.col(value) if isinstance(value, str) else value


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_items(column: ColumnOrName) -> Column:
    """Split a comma-separated string into non-empty items, preserving order and duplicates."""
    return F.array_remove(F.split(column, ","), "")


def split_distinct_items(*columns: ColumnOrName) -> Column:
    """Return the distinct non-empty items across one or more comma-separated strings."""
    return F.array_distinct(split_items(F.concat_ws(",", *columns)))


def is_single_item(column: ColumnOrName) -> Column:
    """Check whether a comma-separated string contains exactly one item."""
    column = as_column(column)
    return (column != "") & ~column.contains(",")


def to_long(text: ColumnOrName) -> Column:
    """Parse a quoted JSON integer as a bigint, returning null on invalid input or overflow."""
    return F.regexp_extract(text, r"\A\s*+([+-]?[0-9]++)\s*+\z", 1).try_cast("bigint")


def subject_template(subject: ColumnOrName) -> Column:
    """Normalize a subject so that variants of an automated notification share one template.

    Lowercases, collapses whitespace, strips reply and forward prefixes, and masks numbers with `#`.
    """
    normalized = F.trim(F.regexp_replace(ascii_lower(subject), r"\s++", " "))
    unprefixed = F.regexp_replace(normalized, r"\A(?:(?:re|fwd?): ?)++", "")
    return F.regexp_replace(unprefixed, "[0-9]++", "#")

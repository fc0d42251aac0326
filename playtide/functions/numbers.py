"""Parse player counts, detect missing values, and format numbers for reports."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, format_number, lit, nanvl, replace, when

# Spark's casts also accept "NaN", "1d" and "0x1p3", so validate against these patterns first.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Placeholders that the source pages use for a count of zero.
ZERO_PLACEHOLDERS = ("", "-")

_PATTERNS = {"bigint": INTEGER_PATTERN, "double": DECIMAL_PATTERN}


def clean_cell(text: Column) -> Column:
    """Remove thousands separators from a table cell's text."""
    return replace(text, lit(","), lit(""))


def parse_count(text: Column, data_type: str) -> Column:
    """Parse a cleaned cell as ``"bigint"`` or ``"double"``: 0 for a placeholder, null if invalid."""
    number = text.try_cast(data_type)
    is_valid = text.rlike(rf"\A{_PATTERNS[data_type]}\z") & ~is_infinite(number)
    return when(text.isin(*ZERO_PLACEHOLDERS), lit(0).cast(data_type)).when(
        is_valid, number
    )


def is_infinite(value: Column) -> Column:
    """Return true for positive or negative infinity, which a cast to double yields on overflow."""
    return F.abs(value.cast("double")).eqNullSafe(float("inf"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass any threshold."""
    return nanvl(value, lit(None).cast("double"))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true for rows where all of ``columns`` are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in columns), lit(True))


def format_metric(value: Column, digits: int = 0) -> Column:
    """Format with thousands separators and half-even rounding: 1234.5 becomes ``1,234``."""
    return format_number(bround(value, digits), digits)

"""Parse and format month labels such as ``July 2025``."""

import datetime
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    cos,
    date_format,
    greatest,
    lit,
    lower,
    make_date,
    month,
    regexp_extract,
    sin,
    substring,
    when,
)

# Month names as shown on the history pages, and the label of the current, incomplete period.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
CURRENT_PERIOD_LABEL = "Last 30 Days"

_STRICT_LABEL = (
    rf"(?i)\A(?:{'|'.join(MONTH_NAMES)})\p{{IsWhite_Space}}+(?!0000)[0-9]{{4}}\z"
)
_FIRST_WORD = r"(?U)\A\s*(\S+)"
_INTEGER_SECOND_WORD = r"(?U)\A\s*+\S++\s++([+-]?[0-9]++)(?:\s|\z)"


def parse_month_date(label: Column) -> Column:
    """Strictly parse a label to the first day of its month; null if invalid.

    The label must be exactly a full month name (case-insensitive), whitespace and a
    four-digit year.
    """
    abbreviations = lit([name[:3].lower() for name in MONTH_NAMES])
    month_num = array_position(abbreviations, lower(substring(label, 1, 3))).cast("int")
    year = substring(label, -4, 4).try_cast("int")
    return when(label.rlike(_STRICT_LABEL), make_date(year, month_num, lit(1)))


def parse_year(label: Column, as_of: datetime.date) -> Column:
    """Leniently parse the year from the label's second word; null if it is not an integer.

    The current period label maps to the year of ``as_of``.
    """
    second_word = regexp_extract(label, _INTEGER_SECOND_WORD, 1).try_cast("int")
    return when(label.contains(CURRENT_PERIOD_LABEL), as_of.year).otherwise(second_word)


def parse_month_num(label: Column, year: Column, as_of: datetime.date) -> Column:
    """Leniently parse the month number; null if the label's ``year`` is null.

    The current period label maps to the month of ``as_of``. If the first word is not a
    capitalised month name, the month defaults to January.
    """
    month_position = array_position(
        lit(list(MONTH_NAMES)), regexp_extract(label, _FIRST_WORD, 1)
    )
    month_num = greatest(month_position.cast("int"), lit(1))
    return when(label.contains(CURRENT_PERIOD_LABEL), as_of.month).when(
        year.isNotNull(), month_num
    )


def calendar_month(date: Column) -> Column:
    """Return the month (1-12) of a date or ISO date string; null if invalid."""
    return month(date.try_cast("date"))


def month_index(date: Column) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(date) * 12 + month(date)


def encode_cyclical_month(month_num: Column) -> dict[str, Column]:
    """Encode the month as ``month_sin`` and ``month_cos``, so December is adjacent to January."""
    angle = month_num * math.tau / 12
    return {"month_sin": sin(angle), "month_cos": cos(angle)}


def month_label(date: Column) -> Column:
    """Format a date as a month label in the source pages' format, such as ``July 2025``."""
    return date_format(date, "MMMM yyyy")


def range_label(start_date: Column, end_date: Column) -> Column:
    """Build a chart caption such as ``Data: July 2012 to March 2025``; null if either date is null."""
    return concat(
        lit("Data: "), month_label(start_date), lit(" to "), month_label(end_date)
    )

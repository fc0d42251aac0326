"""Pure-Python reference implementations of month label and CSV parsing, cleaning and loading."""

import calendar
import csv
import datetime
import math
import re
from collections import defaultdict
from functools import cache

import pyarrow.parquet as pq

from playtide.plans.inputs import LOAD_DATE

MONTH_NAMES = list(calendar.month_name)


@cache
def read(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def nulls_last_key(*values):
    return [(value is None, value) for value in values]


def parse_date_strict(label):
    try:
        return datetime.datetime.strptime(label or "", "%B %Y").date()
    except ValueError:
        return None


def parse_period_lenient(label, as_of=LOAD_DATE):
    if "Last 30 Days" in (label or ""):
        return as_of.year, as_of.month
    month_name, year, *_ = (label or "").split() + ["", ""]
    if re.fullmatch(r"[+-]?[0-9]+", year):
        return int(year), (
            MONTH_NAMES.index(month_name) if month_name in MONTH_NAMES else 1
        )
    return None


def parse_number(text, number_type):
    """Parse ``text`` as int or float; raise ValueError if it is invalid for the column type."""
    value = number_type(text)
    if not (abs(value) < 2**63 if number_type is int else math.isfinite(value)):
        raise ValueError(text)
    return value


def parse_line(line):
    """Parse a CSV line into five or six typed fields, or return None if it is not a valid record."""
    try:
        appid, name, month, avg, peak, *date = next(csv.reader([line], strict=True))
        record = (
            parse_number(appid, int),
            name or None,
            month or None,
            parse_number(avg, float) if avg else None,
            parse_number(peak, int) if peak else None,
            *(datetime.date.fromisoformat(day) if day else None for day in date),
        )
    except (csv.Error, ValueError):
        return None
    return record if len(record) <= 6 else None


def clean_records(records, threshold=500, run_length=2):
    rows_by_game = defaultdict(list)
    for appid, name, month, avg, peak, *_ in records:
        if name is not None:
            rows_by_game[name].append(
                (appid, name, month, avg, peak, parse_date_strict(month))
            )
    cleaned = []
    for rows in rows_by_game.values():
        rows.sort(key=lambda row: nulls_last_key(row[5], row[0], *row[2:5]))
        is_active = [row[3] is not None and row[3] >= threshold for row in rows]
        run_starts = (
            n
            for n in range(len(rows))
            if sum(is_active[n : n + run_length]) == run_length
        )
        cleaned += rows[next(run_starts, 0) :]
    return cleaned


def load(records):
    """Build the games and history rows from five- or six-field records."""
    history = [
        (
            appid,
            month,
            avg,
            peak,
            *period,
            date[0] if date else parse_date_strict(month),
        )
        for appid, _, month, avg, peak, *date in records
        if (period := parse_period_lenient(month))
    ]
    return {record[:2] for record in records}, history

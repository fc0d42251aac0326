"""Check URL captures against the blocklists and allowlists in effect at fetch time.

Each list is a change log of timestamped entries that block, allow or clear a pattern. An entry
is valid until the next one for the same list and pattern, which gives its validity interval.

The as-of join is keyed on pattern and calendar month. An interval is assigned to its start and
end months, and a capture joins on the latest month, up to its own, in which the pattern has an
entry. This limits join fan-out for frequently fetched hosts and frequently edited patterns,
without replicating an interval for every month it spans.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    trim,
    year,
)

from playtide.llm.documents import left_join_with_defaults
from playtide.operators.joins import join_lookup
from playtide.sources.storage import materialize, workspace

# Optional scheme and user info, then host (group 1), port and path (group 2).
_URL_PATTERN = r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
_ACTIONS = ("clear", "allow", "block")
_KEY_COLUMNS = ("list_name", "pattern")


def _parts(url: Column, group: int, separator: str) -> Column:
    component = regexp_extract(trim(url), _URL_PATTERN, group)
    return array_remove(
        split(lower(component) if group == 1 else component, separator), ""
    )


def _host_labels(url: Column) -> Column:
    return _parts(url, 1, r"\.")


def _path_segments(url: Column) -> Column:
    return _parts(url, 2, "/")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", concat_ws(".", labels), segments)


def _month_index(timestamp_col: str) -> Column:
    return year(timestamp_col) * 12 + F.month(timestamp_col)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a change log to ``(list_name, pattern, action, valid_from, valid_to)`` intervals.

    An entry is ``(list_name, pattern, action, effective_at)``. Its pattern is a domain with
    an optional path, and its action is ``block``, ``allow`` or ``clear``. ``valid_from`` is
    inclusive, and ``valid_to`` is exclusive and null for the current interval.

    For entries with the same timestamp, the precedence is ``block``, ``allow``, ``clear``.
    Entries with no host, no timestamp or an unknown action are ignored. A null list name is
    treated as an empty string.
    """
    pattern = col("pattern")
    events = (
        entries.filter(
            (size(_host_labels(pattern)) > 0) & col("action").isin(*_ACTIONS)
        )
        .groupBy(
            coalesce("list_name", lit("")).alias("list_name"),
            _build_pattern(_host_labels(pattern), _path_segments(pattern)).alias(
                "pattern"
            ),
            col("effective_at").cast("timestamp_ntz").alias("valid_from"),
        )
        .agg(
            F.max(array_position(lit(list(_ACTIONS)), col("action"))).alias("strength")
        )
        .dropna(subset="valid_from")
        .withColumn("month", _month_index("valid_from"))
    )
    # A month's last entry ends at the first entry of a later month. Using two windows limits
    # each window partition to one month of a pattern's entries, or to one row per month.
    month_window = Window.partitionBy(*_KEY_COLUMNS).orderBy("month")
    next_month_starts = (
        events.groupBy(*_KEY_COLUMNS, "month")
        .agg(F.min("valid_from").alias("first"))
        .select(
            *_KEY_COLUMNS,
            "month",
            lead("first").over(month_window).alias("in_later_month"),
        )
    )
    next_in_month = lead("valid_from").over(
        Window.partitionBy(*_KEY_COLUMNS, "month").orderBy("valid_from")
    )
    return events.join(next_month_starts, [*_KEY_COLUMNS, "month"]).select(
        *_KEY_COLUMNS,
        element_at(lit(list(_ACTIONS)), col("strength").cast("int")).alias("action"),
        "valid_from",
        coalesce(next_in_month, "in_later_month").alias("valid_to"),
    )


def _expand_lookup_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each fetch into its candidate patterns, up to the lists' maximum pattern depth."""
    pattern = col("pattern")
    url = col("fetch.url")
    max_depths = intervals.agg(
        F.max(size(_host_labels(pattern))), F.max(size(_path_segments(pattern)))
    )
    max_labels, max_segments = (lit(n or 0) for n in max_depths.first())
    n_labels = col("n_labels")
    n_segments = col("n_segments")
    candidate_pattern = _build_pattern(
        F.slice("labels", -n_labels, n_labels), F.slice("segments", 1, n_segments)
    )
    return (
        fetches.withColumns(
            {"labels": _host_labels(url), "segments": _path_segments(url)}
        )
        .filter(least(size("labels"), max_labels) > 0)
        .withColumn(
            "n_labels", explode(sequence(lit(1), least(size("labels"), max_labels)))
        )
        .withColumn(
            "n_segments",
            explode(sequence(lit(0), least(size("segments"), max_segments))),
        )
        .select("fetch", "n_labels", "n_segments", candidate_pattern.alias("pattern"))
    )


def _join_active_entries(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join lookups to each list's block or allow interval that contains the fetch time."""
    entry_months = intervals.groupBy(*_KEY_COLUMNS).agg(
        collect_set(_month_index("valid_from")).alias("months")
    )
    latest_month = array_max(
        F.filter("months", lambda month: month <= _month_index("fetch.at"))
    )
    boundary_months = array_distinct(
        array_compact(array(_month_index("valid_from"), _month_index("valid_to")))
    )
    intervals_by_month = intervals.filter(col("action") != "clear").withColumn(
        "month", explode(boundary_months)
    )
    fetched_at = col("fetch.at")
    return (
        join_lookup(lookups, entry_months, ["pattern"])
        .withColumn("month", latest_month)
        .join(intervals_by_month, [*_KEY_COLUMNS, "month"])
        .filter(
            (col("valid_from") <= fetched_at)
            & coalesce(fetched_at < col("valid_to"), lit(True))
        )
    )


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the best-matching ``entry`` to rows with ``url`` and ``fetched_at``.

    ``entries`` is a change log as described in ``build_validity_intervals``. A pattern matches
    its domain and all subdomains, case-insensitively, and its path and all subpaths. Scheme,
    user, port, query and fragment are ignored. Entries active at fetch time are ranked by
    longest domain, then longest path, then ``block`` over ``allow``, then list name descending.

    A capture with no matching entry, such as one with a null URL or timestamp, has a null
    ``entry`` and is not blocked. Duplicate rows are preserved, and other columns pass through
    unless they share a name with an output column.
    """
    fetch_key = struct("url", col("fetched_at").cast("timestamp_ntz").alias("at"))
    with workspace(captures.sparkSession) as stage:
        intervals = stage(build_validity_intervals(entries))
        entry = struct(*intervals.columns).alias("entry")
        precedence = struct("n_labels", "n_segments", col("action") == "block", entry)
        lookups = _expand_lookup_patterns(
            captures.select(fetch_key.alias("fetch")), intervals
        )
        best_matches = materialize(
            _join_active_entries(lookups, intervals)
            .groupBy("fetch")
            .agg(F.max(precedence)["entry"].alias("entry"))
        )
    joined = left_join_with_defaults(
        captures, best_matches, {"entry": lit(None)}, key=fetch_key
    )
    return joined.withColumn("blocked", col("entry.action").eqNullSafe("block"))

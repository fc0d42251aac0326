"""Trim leading inactive rows, such as a pre-launch closed test, from each game's history.

A frequently scraped game repeats its months in every fetch, but finding its cutoff does not
require all of those rows. Adjacent rows with the same id and month label on the same side of
the threshold are aggregated into one *segment* with a ``weight``. For a long series, the cutoff
is computed from its segments and compared with its rows, which are spread over many tasks. For
a short series, each row serves as its own segment, which takes one shuffle and no aggregation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    grouping,
    isnull,
    lag,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from playtide.functions.numbers import nan_to_null
from playtide.operators.joins import Names, materialize_filtered_games, union_all
from playtide.operators.ordering import top_k_rows_per_group
from playtide.operators.periods import with_dates
from playtide.operators.series import GAME_KEY, Layout, SeriesSet
from playtide.schemas import RAW_RECORD_SCHEMA
from playtide.sources.storage import Transform, materialize

# Null dates sort last. The other columns are tie-breakers that keep the order deterministic.
_ROW_ORDER = ("date", "appid", "month", "avg_players")


@dataclass(frozen=True)
class ActivityRule:
    """A game is active from its first ``run_length`` consecutive rows at ``threshold`` or more.

    Runs count rows, not calendar months, and a missing average breaks them.
    """

    threshold: float = 500
    run_length: int = 3

    def __post_init__(self):
        if self.run_length < 1:
            raise ValueError(f"run_length must be at least 1, got {self.run_length}")


DEFAULT_RULE = ActivityRule()
# The jobs use a shorter run length than the operator's default.
JOB_RULE = ActivityRule(run_length=2)


def _series_order() -> list[Column]:
    return [asc_nulls_last(name) for name in _ROW_ORDER]


def _compress_to_segments(
    raw_df: DataFrame, keys: Sequence[str], rules: Sequence[ActivityRule]
) -> DataFrame:
    """Aggregate to one row per segment, with its month label, minimum average and row count."""
    average = nan_to_null(col("avg_players"))
    level = sum(
        (average >= threshold).cast("int")
        for threshold in {rule.threshold for rule in rules}
    )
    return materialize(
        raw_df.groupBy(*dict.fromkeys([*keys, "appid", "month"]), level.alias("level"))
        .agg(F.min(average).alias("avg_players"), count("*").alias("weight"))
        .drop("level")
    )


def _segments_to_series(segments_df: DataFrame, keys: Sequence[str]) -> SeriesSet:
    """Build ordered series from segments; a name shared by many ids can still be a long series."""
    return SeriesSet.of(with_dates(segments_df), keys, _series_order())


def _with_first_run_positions(
    segments: SeriesSet, rules: Mapping[str, ActivityRule]
) -> SeriesSet:
    """Add a column per rule with the start position of the series' first active run, if any."""
    max_lag = max(rule.run_length for rule in rules.values()) - 1

    def get_lag_name(name: str, offset: int) -> str:
        return f"{name}_{offset}" if offset else name

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        lag_specs = product(("avg_players", "weight"), range(1, max_lag + 1))
        return {
            get_lag_name(name, offset): lag(name, offset).over(window)
            for name, offset in lag_specs
        }

    def get_current_run_start(rule: ActivityRule) -> Column:
        start = lit(None)
        all_active = lit(True)
        n_rows = lit(0)
        for offset in range(rule.run_length):
            all_active &= col(get_lag_name("avg_players", offset)) >= rule.threshold
            n_rows += col(get_lag_name("weight", offset))
            is_run = all_active & (n_rows >= rule.run_length)
            start = when(is_run, col("pos") - offset).otherwise(start)
        return start

    first_runs = {
        name: F.min(get_current_run_start(rule)) for name, rule in rules.items()
    }
    return segments.look_back(max_lag, build_lag_columns).with_totals(**first_runs)


def _series_sort_key() -> Column:
    """Return a struct whose comparison order matches the sort order of rows and segments."""
    fields = (
        struct(isnull(name).alias("last"), name).alias(name) for name in _ROW_ORDER
    )
    return struct(*fields)


def _repartition_rows(raw_df: DataFrame, layout: Layout) -> SeriesSet:
    """Repartition all rows in one shuffle, keeping short series whole and salting long ones."""
    if layout.long_keys is not None:
        long_keys_df = layout.long_keys.withColumn("_share", lit(True))
        salt = pmod(
            xxhash64(*raw_df.columns, spark_partition_id()), lit(layout.long_tasks)
        )
        raw_df = raw_df.join(long_keys_df, list(layout.keys), "left")
        raw_df = raw_df.withColumn("_share", when(col("_share"), salt).otherwise(0))
        num_partitions = max(layout.short_tasks, layout.long_tasks)
        layout = replace(
            layout,
            keys=(*layout.keys, "_share"),
            long_keys=None,
            short_tasks=num_partitions,
        )
    weighted_df = with_dates(layout.short_rows(raw_df)).withColumn("weight", lit(1))
    return SeriesSet.arrange(layout, _series_order(), weighted_df)


def _mark_active_segments(segments: SeriesSet, rule: ActivityRule) -> SeriesSet:
    is_kept = col("pos") >= coalesce("first_run", lit(1))
    return _with_first_run_positions(segments, {"first_run": rule}).with_columns(
        {"kept": is_kept}
    )


def mark_active(
    raw_df: DataFrame,
    rule: ActivityRule,
    keys: Sequence[str] = GAME_KEY,
    stage: Transform | None = None,
) -> DataFrame:
    """Add ``date`` and a ``kept`` flag that is false before a series' first active run, if any.

    ``start_date`` and ``end_date`` span the series' kept rows. Rows with a null key are dropped.
    Pass ``stage`` when the result is read several times. Cutoffs for long series are then also
    computed from the staged rows, so ``raw_df`` is scanned only twice, once just for its keys.
    """
    raw_df = raw_df.select(*dict.fromkeys([*RAW_RECORD_SCHEMA.names, *keys]))
    date = col("date")
    kept_date = when(col("kept"), date)
    date_bounds = {"start_date": F.min(kept_date), "end_date": F.max(kept_date)}
    columns = [*raw_df.columns, "date", "kept", *date_bounds]
    layout = Layout.measure(raw_df, keys)
    marked_df = (
        _mark_active_segments(_repartition_rows(raw_df, layout), rule)
        .with_totals(**date_bounds)
        .rows.select(columns)
    )
    if stage:
        raw_df = marked_df = stage(marked_df)
    if (long_df := layout.long_rows(raw_df)) is None:
        return marked_df

    segments_df = _mark_active_segments(
        _segments_to_series(_compress_to_segments(long_df, keys, [rule]), keys), rule
    ).rows
    bound_aggs = (bound.alias(name) for name, bound in date_bounds.items())
    cutoff = struct(F.min(_series_sort_key()).alias("place"), *bound_aggs)
    cutoffs_df = materialize(
        segments_df.filter("kept").groupBy(*keys).agg(cutoff.alias("cut"))
    )
    # The date check short-circuits the full sort key comparison for most rows.
    is_after_start = coalesce(date > col("cut.start_date"), lit(False))
    long_exprs = {"kept": is_after_start | (_series_sort_key() >= col("cut.place"))}
    long_exprs |= {name: col("cut")[name] for name in date_bounds}
    is_short = isnull("cut")
    output_exprs = {
        name: when(is_short, col(name)).otherwise(long_exprs[name])
        for name in long_exprs
    }
    return (
        marked_df.join(cutoffs_df, list(keys), "left")
        .withColumns(output_exprs)
        .select(columns)
    )


def trim_leading_inactive(
    raw_df: DataFrame,
    rule: ActivityRule = DEFAULT_RULE,
    keys: Sequence[str] = GAME_KEY,
    stage: Transform | None = None,
) -> DataFrame:
    """Drop the rows before each series' first active run and add ``date``.

    Later inactive rows are kept, and a series that never becomes active is not trimmed.
    """
    return (
        mark_active(raw_df, rule, keys, stage)
        .filter("kept")
        .drop("kept", "start_date", "end_date")
    )


def _cuts(segments_df: DataFrame, rules: Sequence[ActivityRule]) -> DataFrame:
    """Return ``n_rows`` and ``n_cut`` (null without an active run) per game and ``rule`` index."""
    rules_by_column = {f"first_run{index}": rule for index, rule in enumerate(rules)}
    trim_counts = (
        F.sum((col("pos") < col(name)).cast("int") * col("weight"))
        for name in rules_by_column
    )
    return (
        _with_first_run_positions(
            _segments_to_series(segments_df, GAME_KEY), rules_by_column
        )
        .rows.groupBy("game_name")
        .agg(F.sum("weight").alias("n_rows"), array(*trim_counts).alias("cuts"))
        .select("game_name", "n_rows", posexplode("cuts").alias("rule", "n_cut"))
    )


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0))


def cleaning_report(raw_df: DataFrame, rule: ActivityRule = JOB_RULE) -> DataFrame:
    """Count rows before and after cleaning, per game and in total; null names count as removed."""
    segments_df = _compress_to_segments(raw_df, GAME_KEY, [rule])
    null_name_counts_df = segments_df.filter(col("game_name").isNull()).agg(
        _sum_or_zero("weight").alias("n_rows"), _sum_or_zero("weight").alias("n_cut")
    )
    return (
        union_all(_cuts(segments_df, [rule]), null_name_counts_df)
        .rollup("game_name")
        .agg(
            when(grouping("game_name") == 1, "total").otherwise("game").alias("scope"),
            F.sum("n_rows").alias("rows_before"),
            _sum_or_zero("n_cut").alias("rows_removed"),
        )
        .filter((col("scope") == "total") | col("game_name").isNotNull())
        .select(
            "scope",
            coalesce("game_name", lit("")).alias("game_name"),
            "rows_before",
            (col("rows_before") - col("rows_removed")).alias("rows_after"),
            "rows_removed",
        )
    )


def trim_parameter_sweep(
    raw_df: DataFrame,
    thresholds: Sequence[float] = (100, 500, 1000),
    run_lengths: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Count the games and rows that each threshold and run length would trim, in one pass."""
    rules = [
        ActivityRule(threshold, run_length)
        for threshold in thresholds
        for run_length in run_lengths
    ]
    rule_index = col("rule").cast("int")
    # A placeholder row per rule keeps every rule in the result when there are no games.
    placeholders_df = raw_df.sparkSession.range(len(rules), numPartitions=1).toDF(
        "rule"
    )
    return (
        union_all(
            _cuts(_compress_to_segments(raw_df, GAME_KEY, rules), rules),
            placeholders_df,
        )
        .groupBy("rule")
        .agg(
            get(lit([rule.threshold for rule in rules]), rule_index).alias("threshold"),
            get(lit([rule.run_length for rule in rules]), rule_index).alias(
                "run_length"
            ),
            count("n_cut").alias("games_with_run"),
            count_if(col("n_cut") > 0).alias("games_trimmed"),
            (_sum_or_zero("n_rows") - _sum_or_zero("n_cut")).alias("rows_kept"),
            _sum_or_zero("n_cut").alias("rows_removed"),
        )
        .drop("rule")
    )


def get_first_rows_by_stage(marked_df: DataFrame, n: int, order_by: str) -> DataFrame:
    """Return the first ``n`` ``mark_active`` rows per game and ``stage``, numbered by ``pos``."""
    stages = when(col("kept"), lit(["before", "after"])).otherwise(lit(["before"]))
    order = [asc_nulls_last(name) for name in (order_by, "avg_players", "peak_players")]
    exploded_df = marked_df.withColumn("stage", explode(stages))
    return top_k_rows_per_group(exploded_df, ["game_name", "stage"], order, n, "pos")


def sample_before_after(
    raw_df: DataFrame,
    names: Names,
    rule: ActivityRule = JOB_RULE,
    n: int = 5,
    order_by: str = "month",
) -> DataFrame:
    """Return the first ``n`` rows of each requested game before and after cleaning.

    By default, month labels sort lexicographically, so April comes first; pass ``"date"`` for
    chronological order.
    """
    return get_first_rows_by_stage(
        mark_active(materialize_filtered_games(raw_df, names), rule), n, order_by
    ).select("game_name", "stage", "pos", "month", "avg_players", "peak_players")

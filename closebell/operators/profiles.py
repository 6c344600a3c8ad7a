"""Data quality profiles for prediction logs, and reports that combine them with accuracy metrics."""

from collections.abc import Sequence
from itertools import batched, chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.functions.samples import sample_mode, quantile, sorted_sample
from closebell.operators.accuracy import ERROR_METRICS, error_metrics
from closebell.operators.features import direction
from closebell.operators.logs import (
    LOG_NUMBERS,
    LOG_VALUES,
    align_forecasts_with_targets,
)
from closebell.operators.series import nullify_non_finite
from closebell.sources.schemas import INDICATORS, LOG_KEY

NUMERIC_COLUMNS = (
    "open_px",
    "high_px",
    "low_px",
    "target",
    "volume",
    *INDICATORS,
    "prediction",
)
CATEGORY_COLUMNS = ("bar_date", "direction", "predicted_action")
PROFILE_COLUMNS = ("summary", "numeric_columns", "category_columns")
CORRELATION_EPSILON = 1e-9
PAIRS_PER_ROW = 5

# SQL fragments shared by numeric and categorical profiles. ``c`` is a struct holding a column's sorted sample.
_COUNTS_SQL = """
    c.column_name as column_name, bigint(size(c.sample)) as n_values, c.n_rows - size(c.sample) as n_missing,
    bigint(size(array_distinct(c.sample))) as n_distinct
"""
_MIN_MAX_SQL = (
    "get(c.sample, 0) as min_value, get(c.sample, size(c.sample) - 1) as max_value"
)


def summarize_stored_log(log: DataFrame) -> DataFrame:
    """Count rows, missing cells, duplicates and empty or constant columns in each stored log, including reruns."""
    profiled_columns = ("bar_date", *LOG_VALUES)
    distinct_rows = (
        nullify_non_finite(log, LOG_NUMBERS)
        .groupBy(*LOG_KEY, *profiled_columns)
        .agg(F.count("*").alias("copies"))
    )

    def count_columns_sql(condition: str) -> str:
        return " + ".join(
            f"if({condition.format(name)}, 1, 0)" for name in profiled_columns
        )

    return distinct_rows.groupBy(*LOG_KEY).agg(
        F.expr("sum(copies) as n_rows"),
        F.expr(f"sum(copies * ({count_columns_sql('{0} is null')})) as missing_cells"),
        F.expr("sum(copies) - count(*) as duplicate_rows"),
        F.expr("sum(copies) - size(collect_set(bar_date)) as repeated_dates"),
        F.expr(f"{count_columns_sql('min({0}) is null')} as empty_columns"),
        F.expr(f"{count_columns_sql('min({0}) = max({0})')} as constant_columns"),
        F.expr("min(bar_date) as first_date"),
        F.expr("max(bar_date) as last_date"),
    )


def profile_numeric_columns(aligned: DataFrame) -> DataFrame:
    """Return one row per log and numeric column with counts, mode, range, moments and exact quartiles."""
    return (
        aligned.groupBy(*LOG_KEY)
        .agg(_numeric_samples())
        .select(*LOG_KEY, F.inline(_numeric_profiles()))
    )


def profile_category_columns(aligned: DataFrame) -> DataFrame:
    """Return one row per log and string or date column with counts, mode and range."""
    log_samples = (
        aligned.withColumn("direction", direction())
        .groupBy(*LOG_KEY)
        .agg(_category_samples())
    )
    return log_samples.select(*LOG_KEY, F.inline(_category_profiles()))


def build_log_reports(log: DataFrame, keys: Sequence[str] = LOG_KEY) -> DataFrame:
    """Build one report row with error metrics, a summary and all column profiles per log with at least two dates.

    Each report is computed in a single aggregation and fits in one row, so it can be replaced as a unit.
    """
    aligned = align_forecasts_with_targets(log, LOG_VALUES, keys).withColumn(
        "direction", direction()
    )
    log_stats = aligned.groupBy(*keys).agg(
        F.expr("count(*) as aligned_rows"),
        *error_metrics(),
        F.expr("sum(entries - 1) as reruns"),
        F.expr("min(bar_date) as first_date"),
        F.expr("max(bar_date) as last_date"),
        _numeric_samples(),
        _category_samples(),
    )
    profiled = log_stats.withColumns(
        {
            "numeric_columns": _numeric_profiles(),
            "category_columns": _category_profiles(),
        }
    )

    def sum_over_profiles_sql(term: str) -> str:
        return " + ".join(
            f"aggregate({profile_type}_columns, 0L, (n, c) -> n + {term})"
            for profile_type in ("numeric", "category")
        )

    summary_sql = f"""
        struct(aligned_rows as n_rows, {sum_over_profiles_sql("c.n_missing")} as missing_cells, reruns,
               {sum_over_profiles_sql("int(c.n_distinct = 0)")} as empty_columns,
               {sum_over_profiles_sql("int(c.n_distinct = 1)")} as constant_columns, first_date, last_date) as summary
    """
    return profiled.selectExpr(
        *keys,
        "aligned_rows",
        *ERROR_METRICS,
        summary_sql,
        "numeric_columns",
        "category_columns",
    )


def compute_correlations(aligned: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric columns per log, using rows where both are non-null."""
    # Aggregating all pairs at once exceeds Spark's codegen limits, while one row per pair multiplies hashing by 45.
    # Batching a few pairs per row is several times faster than either.
    pair_blocks = list(batched(combinations(NUMERIC_COLUMNS, 2), PAIRS_PER_ROW))
    slots = range(PAIRS_PER_ROW)
    stack_args = ", ".join(
        f"{block_index}, {', '.join(chain(*block))}"
        for block_index, block in enumerate(pair_blocks)
    )
    stack_aliases = ", ".join(f"a{slot}, b{slot}" for slot in slots)
    stacked = aligned.selectExpr(
        *LOG_KEY, f"stack({len(pair_blocks)}, {stack_args}) as (block, {stack_aliases})"
    )
    correlations_sql = ", ".join(_pearson_sql(f"a{slot}", f"b{slot}") for slot in slots)
    correlations = stacked.groupBy(*LOG_KEY, "block").agg(
        F.expr(f"posexplode(array({correlations_sql})) as (slot, pair)")
    )
    column_a_names, column_b_names = (
        ", ".join(map(repr, names)) for names in zip(*chain(*pair_blocks))
    )
    return correlations.selectExpr(
        *LOG_KEY,
        f"array({column_a_names})[block * {PAIRS_PER_ROW} + slot] as column_a",
        f"array({column_b_names})[block * {PAIRS_PER_ROW} + slot] as column_b",
        "pair.n_rows",
        f"if(abs(pair.pearson) <= {CORRELATION_EPSILON}, 0, nanvl(pair.pearson, null)) as pearson",
    )


def _pearson_sql(a: str, b: str) -> str:
    """Build aggregate SQL for the non-null pair count and correlation. Spark's ``corr`` fails on constant columns."""
    paired_values = f"if({b} is null, null, {a})", f"if({a} is null, null, {b})"
    both_non_constant = " and ".join(
        f"min({value}) < max({value})" for value in paired_values
    )
    pearson = f"try_divide(regr_sxy({a}, {b}), sqrt(regr_sxx({a}, {b})) * sqrt(regr_syy({a}, {b})))"
    return f"struct(regr_count({a}, {b}) as n_rows, if({both_non_constant}, {pearson}, null) as pearson)"


def _numeric_samples() -> Column:
    """Aggregate each numeric column of a log into a sorted sample and its moments. Adding 0 normalizes -0.0 to 0.0."""
    samples = (
        f"""struct('{name}' as column_name, count(*) as n_rows, {sorted_sample(f"{name} + 0")} as sample,
                   avg({name}) as mean_value, stddev_samp({name}) as std_value)"""
        for name in NUMERIC_COLUMNS
    )
    return F.expr(f"array({', '.join(samples)}) as numeric_samples")


def _category_samples() -> Column:
    """Aggregate each string or date column of a log into a sorted sample of strings."""
    samples = (
        f"struct('{name}' as column_name, count(*) as n_rows, {sorted_sample(f'string({name})')} as sample)"
        for name in CATEGORY_COLUMNS
    )
    return F.expr(f"array({', '.join(samples)}) as category_samples")


def _numeric_profiles() -> Column:
    quartiles = ", ".join(
        f"{quantile('c.sample', percent / 100)} as q{percent}"
        for percent in (25, 50, 75)
    )
    is_constant = "size(c.sample) > 1 and c.sample[0] = c.sample[size(c.sample) - 1]"
    return F.expr(f"""
        transform(numeric_samples, c -> struct(
            {_COUNTS_SQL}, {sample_mode("c.sample")}.value as most_common, {_MIN_MAX_SQL},
            c.mean_value as mean_value, if({is_constant}, 0, c.std_value) as std_value, {quartiles}))
        """)


def _category_profiles() -> Column:
    return F.expr(f"""
        zip_with(category_samples, transform(category_samples, c -> {sample_mode("c.sample")}), (c, mode) -> struct(
            {_COUNTS_SQL}, mode.value as most_common, bigint(mode.rows) as most_common_rows, {_MIN_MAX_SQL}))
        """)

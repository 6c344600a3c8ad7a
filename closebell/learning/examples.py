"""Training examples: labels, dataset splits, feature scaling and feature vectors.

``phase`` is the dataset split: training, validation, test or holdout. It is null for bars not used as examples.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.names import UNKNOWN_COMPANY, data_file
from closebell.functions.numbers import sample_stddev
from closebell.learning.spec import DATE_PARTS, ModelSpec
from closebell.operators.features import build_filled_features, with_day_labels
from closebell.operators.feeds import deduplicate_vendor_bars
from closebell.operators.series import (
    fill_missing_with_zero,
    date_ordered_window,
    get_latest_rows,
)
from closebell.session import broadcast_if_small
from closebell.sources.schemas import BAR_FEATURES

# Default training cutoff date (inclusive) and seed for all random operations.
CUTOFF = date(2023, 12, 31)
SEED = 42

# Series metadata needed by a training run: key, symbol, company (used in the model name) and data file name.
SERIES_COLUMNS = ("series", "symbol", "company", "data_file")


def with_chronological_phase(
    bars: DataFrame,
    cutoff: date = CUTOFF,
    percentages: Sequence[int] = (70, 15, 15),
    key: str = "symbol",
) -> DataFrame:
    """Split each stock's labeled bars chronologically up to the cutoff, and assign later ones to the holdout set."""
    window = date_ordered_window([key])
    example_count = F.count_if(F.isnotnull("label") & (F.col("bar_date") <= cutoff))
    position = example_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = example_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    train_pct, val_pct, _ = percentages
    phase_sql = f"""
        case when label is null then null
             when bar_date > date'{cutoff}' then 'holdout'
             when 100 * position <= {train_pct} * total then 'training'
             when 100 * position <= {train_pct + val_pct} * total then 'validation'
             else 'test' end
    """
    numbered = bars.withColumns({"position": position, "total": total})
    return numbered.withColumn("phase", F.expr(phase_sql)).drop("position", "total")


def with_random_phase(
    bars: DataFrame,
    cutoff: date = CUTOFF,
    percentages: Sequence[int] = (70, 10, 20),
    seed: int = SEED,
) -> DataFrame:
    """Split labeled bars up to the cutoff by a hash of seed, symbol and date, so task retries are deterministic."""
    return bars.withColumn(
        "phase",
        random_phase(F.col("bar_date"), F.col("label"), cutoff, percentages, seed),
    )


def random_phase(
    bar_date: Column, label: Column, cutoff: date, percentages: Sequence[int], seed: int
) -> Column:
    """Return the phase that ``with_random_phase`` assigns to the row's symbol on ``bar_date``."""
    train_pct, val_pct, _ = percentages
    bucket = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), "symbol", bar_date), 100)
    phase = (
        F.when(bucket < train_pct, "training")
        .when(bucket < train_pct + val_pct, "validation")
        .otherwise("test")
    )
    return F.when(label.isNotNull() & (bar_date <= cutoff), phase)


def with_leakage_flag(examples: DataFrame) -> DataFrame:
    """Add ``label_crosses`` to flag the last example of a non-holdout phase, whose label comes from outside it."""
    ends_phase = ~F.lead("phase").over(date_ordered_window()).eqNullSafe(F.col("phase"))
    return examples.withColumn(
        "label_crosses", ends_phase & (F.col("phase") != "holdout")
    )


def build_labeled_features(
    vendor_bars: DataFrame,
    vendor_indicators: DataFrame,
    spec: ModelSpec,
    cutoff: date = CUTOFF,
    seed: int = SEED,
) -> DataFrame:
    """Return all bars with imputed features and the spec's ``label`` and ``phase``. Labels are never imputed."""
    features = build_filled_features(
        deduplicate_vendor_bars(vendor_bars).withColumn("label", F.col("close_px")),
        vendor_indicators,
    )
    if spec.target == "next_close":
        features = features.withColumn(
            "label", F.lead("label").over(date_ordered_window())
        )
    # Day labels are derived from each row's prices, so add them last to keep them out of the shuffle.
    return with_day_labels(with_phase(features, spec, cutoff, seed))


def with_phase(
    bars: DataFrame, spec: ModelSpec, cutoff: date, seed: int, key: str = "symbol"
) -> DataFrame:
    """Split the labeled bars of each ``key`` using the spec's split strategy."""
    if spec.split == "random":
        return with_random_phase(bars, cutoff, spec.percentages, seed)
    return with_chronological_phase(bars, cutoff, spec.percentages, key)


def as_stock_series(bars: DataFrame, directory: DataFrame, source: str) -> DataFrame:
    """Add series metadata to each stock's bars, keyed by ``<source>:<symbol>``.

    A missing or shared company name falls back to the symbol, so that model names stay unique.
    """
    companies = directory.groupBy("company").agg(
        F.min("symbol").alias("symbol"), F.count("*").alias("stocks")
    )
    enriched = bars.join(
        companies.filter("stocks = 1").drop("stocks"), "symbol", "left"
    )
    enriched = enriched.withColumn("company", F.coalesce("company", "symbol"))
    return enriched.withColumns(
        {
            "series": F.concat(F.lit(f"{source}:"), "symbol"),
            "data_file": data_file("company"),
        }
    )


def prepare_stored_series(
    features: DataFrame, spec: ModelSpec, cutoff: date = CUTOFF, seed: int = SEED
) -> DataFrame:
    """Build series with zero-filled inputs, ``label`` and ``phase`` from stored features, without recomputing them.

    Published features yield one series per stock, ``published:<symbol>``. Imported features yield one per file,
    ``file:<key>``, deduplicated to the last line per date. A stored label of 0 is a fill value and is treated as null.
    """
    if "object_key" in features.columns:
        lines = features.filter("bar_date is not null")
        lines = lines.select(
            "object_key", "symbol", "bar_date", "line_no", *BAR_FEATURES, "next_close"
        )
        # Repartition by file so that deduplication and the phase split share one shuffle.
        lines = lines.withColumn(
            "series", F.concat(F.lit("file:"), "object_key")
        ).repartition("series")
        daily_bars = get_latest_rows(
            lines, ["series", "object_key", "symbol", "bar_date"], ["line_no"]
        ).withColumns(
            {
                "company": F.regexp_replace("object_key", r"\Adata/|\.csv\z", ""),
                "data_file": F.col("object_key"),
            }
        )
    else:
        directory = (
            features.filter(F.col("company") != UNKNOWN_COMPANY)
            .select("symbol", "company")
            .distinct()
        )
        daily_bars = as_stock_series(
            features.drop("company"), broadcast_if_small(directory), "published"
        )
    label = F.nullif(spec.target, F.lit(0.0)).alias("label")
    bars = fill_missing_with_zero(
        daily_bars.select(*SERIES_COLUMNS, "bar_date", *BAR_FEATURES, label),
        BAR_FEATURES,
    )
    return with_phase(bars, spec, cutoff, seed, "series")


def collect_series(
    bars: DataFrame,
    features: Sequence[str] = BAR_FEATURES,
    keys: Sequence[str] = SERIES_COLUMNS,
) -> DataFrame:
    """Collect each series into one row with a ``days`` array, bounded by the number of calendar days.

    No shuffle is needed if the bars are already partitioned by one of the keys.
    """
    bar_struct = F.struct(
        "bar_date",
        *(name for name in features if name not in DATE_PARTS),
        "label",
        "phase",
    )
    return bars.groupBy(*keys).agg(F.collect_list(bar_struct).alias("days"))


def feature_sql(feature: str, struct_col: str | None = None) -> str:
    """Build the SQL for one model input, read from a feature row or from a struct with the same fields."""
    column = "bar_date" if feature in DATE_PARTS else feature
    value = DATE_PARTS.get(feature, feature)
    return f"double({value.replace(column, f'{struct_col}.{column}') if struct_col else value})"


def input_scaling(features: Sequence[str]) -> Column:
    """Aggregate function: return a model's ``inputs``, the mean and sample standard deviation of each feature."""
    feature_stats = (
        F.struct(
            F.expr(f"'{feature}' as feature"),
            F.expr(f"avg({feature_sql(feature)}) as center"),
            sample_stddev(feature_sql(feature)).alias("spread"),
        )
        for feature in features
    )
    return F.array(*feature_stats).alias("inputs")


def scaling_statistics(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``center`` (mean) and ``spread`` (standard deviation) per stock and feature from training rows only."""
    training = examples.filter("phase = 'training'")
    stock_stats = training.groupBy("symbol").agg(
        F.count("*").alias("n_rows"), input_scaling(features)
    )
    return stock_stats.select("*", F.inline("inputs")).select(
        "symbol", "feature", "n_rows", "center", "spread"
    )


def with_input_vector(
    bars: DataFrame, features: Sequence[str], statistics: DataFrame | None = None
) -> DataFrame:
    """Add a ``features`` vector of unscaled date parts and numeric features z-scored per stock (0 if constant).

    Scaling uses the stored ``statistics`` if given, and otherwise the training rows in ``bars``.
    """
    numeric_features = [name for name in features if name not in DATE_PARTS]
    if statistics is None:
        over_training = "(if(phase = 'training', {0}, null)) over (partition by symbol)"
        mean_sql = f"avg{over_training}"
        stddev_sql = f"stddev_samp{over_training}"
    else:
        scaling_map = F.expr(
            "map_from_entries(collect_list(struct(feature, struct(center, spread)))) as scaling"
        )
        stock_stats = (
            statistics.filter(F.col("feature").isin(numeric_features))
            .groupBy("symbol")
            .agg(scaling_map)
        )
        bars = bars.join(stock_stats, "symbol", "left")
        mean_sql = "scaling['{0}'].center"
        stddev_sql = "scaling['{0}'].spread"
    zscore_template = f"coalesce(try_divide({{0}} - {mean_sql}, {stddev_sql}), 0)"
    values = (
        zscore_template.format(name) if name in numeric_features else feature_sql(name)
        for name in features
    )
    return bars.withColumn("features", F.expr(f"array({', '.join(values)})")).drop(
        "scaling"
    )

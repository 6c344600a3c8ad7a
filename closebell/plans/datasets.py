"""Datasets for model training and evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.learning import examples
from closebell.learning.examples import CUTOFF, SEED
from closebell.learning.spec import load_spec
from closebell.operators.feeds import deduplicate_vendor_bars
from closebell.operators.series import get_first_n_rows, date_ordered_window
from closebell.session import resolve_output_dir
from closebell.sources.landed import read_landed, read_vendor_feeds
from closebell.sources.schemas import BAR_FEATURES, BAR_KEY, BAR_VALUES
from closebell.sources.tables import Table


def series_preview(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, rows: int = 5
) -> DataFrame:
    """Return the first bars of each stock's training and holdout periods."""
    period = F.when(F.col("bar_date") <= cutoff, "training").otherwise("holdout")
    bars = deduplicate_vendor_bars(
        read_landed(spark, data_dir, "vendor_bars")
    ).withColumn("period", period)
    return get_first_n_rows(bars, ["symbol", "period"], rows).select(
        "symbol", "period", "row_no", "bar_date", *BAR_VALUES
    )


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Label each stock's bars with the next close and split them chronologically, 70/15/15 followed by the holdout.

    ``splits`` is partitioned by phase, so each split can be read independently. Dropping the rows flagged by
    ``label_crosses`` leaves a one-bar gap between splits.
    """
    window = date_ordered_window()
    labeled = deduplicate_vendor_bars(
        read_landed(spark, data_dir, "vendor_bars")
    ).select(
        *BAR_KEY,
        F.lead("close_px").over(window).alias("label"),
        F.lead("bar_date").over(window).alias("label_date"),
    )
    splits = examples.with_leakage_flag(
        examples.with_chronological_phase(labeled.filter("label is not null"), cutoff)
    )
    table = Table(
        spark, f"{resolve_output_dir(spark, output_dir)}/splits", partition_by=["phase"]
    )
    return (
        table.overwrite(splits)
        .read()
        .select(*BAR_KEY, "phase", "label", "label_date", "label_crosses")
    )


def seeded_random_split(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, seed: int = SEED
) -> DataFrame:
    """Build a reproducible random split of the bars up to the cutoff: 70% training, 10% validation and 20% test."""
    # Valid ISO date strings sort chronologically, so the cutoff filter can be pushed down to the scan.
    bars = deduplicate_vendor_bars(
        read_landed(spark, data_dir, "vendor_bars").filter(
            F.col("day_text") <= cutoff.isoformat()
        )
    )
    splits = examples.with_random_phase(
        bars.withColumn("label", F.col("close_px")), cutoff, seed=seed
    )
    return splits.filter("label is not null").select(*BAR_KEY, "close_px", "phase")


def input_scaling_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Compute the mean and standard deviation of each model input per stock, on training rows only.

    The statistics are written to ``input_scaling``, using the same field names as a stored model's ``inputs``.
    """
    bars = examples.build_labeled_features(
        *read_vendor_feeds(spark, data_dir), load_spec("next_close_network"), cutoff
    )
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/input_scaling")
    return table.overwrite(examples.scaling_statistics(bars, BAR_FEATURES)).read()


def model_input_vectors(
    spark: SparkSession,
    data_dir: str,
    spec: str = "next_close_network",
    cutoff: date = CUTOFF,
    scaling_dir: str | None = None,
) -> DataFrame:
    """Assemble one feature vector per labeled bar: date features followed by scaled numeric features.

    Set ``scaling_dir`` to a table written by ``input_scaling_statistics`` to reuse its statistics instead of refitting.
    """
    model_spec = load_spec(spec)
    bars = examples.build_labeled_features(
        *read_vendor_feeds(spark, data_dir), model_spec, cutoff
    )
    statistics = Table(spark, scaling_dir).read() if scaling_dir else None
    vectors = examples.with_input_vector(
        bars.filter("phase is not null"), model_spec.features, statistics
    )
    return vectors.select(*BAR_KEY, "phase", "features", "label")

"""Selective refresh of feature files that recomputes only the requested stocks."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.names import company_from_data_file, data_file
from closebell.operators import feeds, gate
from closebell.operators.directory import with_company
from closebell.operators.features import FEATURE_COLUMNS, build_vendor_features
from closebell.session import resolve_output_dir, run_concurrently
from closebell.sources.feature_files import read_feature_files, write_feature_files
from closebell.sources.landed import read_landed, read_vendor_feeds
from closebell.sources.schemas import BAR_KEY
from closebell.sources.tables import Table


def refresh_stocks_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    symbols: tuple[str, ...] | None = None,
    ranges: tuple[gate.PriceRange, ...] = (),
) -> DataFrame:
    """Rebuild features and overwrite the CSV files for the ``symbols`` (default: all) that pass the quality gate.

    ``ranges`` overrides the bounds of individual price columns, e.g. ``high_px=1:9000``. Files are written to
    ``feature_files`` as ``symbol=<symbol>/data_<company>.csv``. Files of other or rejected stocks are left unchanged.

    ``refresh_verdicts`` records each stock's latest result, with the ``reason`` ``no_bar`` or the failing column, its
    value and its allowed range. Rows with unparseable dates go to ``refresh_quarantine``. Returns the rows read back
    from all files, each with its stock's ``outcome``: ``refreshed``, ``kept`` after a rejection, or ``untouched``.
    """
    bars, indicators = read_vendor_feeds(spark, data_dir, symbols)
    requests = (
        bars
        if symbols is None
        else spark.createDataFrame(pa.table({"symbol": pa.array(symbols, pa.string())}))
    )
    symbol_directory = read_landed(spark, data_dir, "symbol_directory", optional=True)
    return refresh_stocks(
        requests,
        bars,
        indicators,
        symbol_directory,
        resolve_output_dir(spark, output_dir),
        ranges,
    )


def refresh_stocks(
    requests: DataFrame,
    vendor_bars: DataFrame,
    vendor_indicators: DataFrame,
    symbol_directory: DataFrame,
    out: str,
    ranges: Sequence[gate.PriceRange] = (),
) -> DataFrame:
    """Refresh each ``symbol`` in ``requests``, which may be large or contain duplicates. See ``refresh_stocks_job``."""
    spark = requests.sparkSession
    requested_symbols = requests.select("symbol").distinct()
    path = f"{out}/feature_files"
    gate_results = gate.with_verdict(
        feeds.get_latest_vendor_bars(vendor_bars), ranges=ranges
    )
    gate_results = gate_results.select(
        *BAR_KEY, "accepted", "reason", *gate.VIOLATION_FIELDS
    )
    outcomes = with_company(requested_symbols, symbol_directory).join(
        gate_results, "symbol", "left"
    )
    outcomes = outcomes.withColumn(
        "reason", F.expr("if(accepted is null, 'no_bar', reason)")
    ).fillna(False, "accepted")
    verdicts = (
        Table(spark, f"{out}/refresh_verdicts", ["symbol"])
        .upsert(outcomes)
        .read_last_write()
    )

    def filter_feeds(stocks: DataFrame) -> list[DataFrame]:
        return [
            feed.join(stocks, "symbol", "left_semi")
            for feed in (vendor_bars, vendor_indicators)
        ]

    accepted = verdicts.filter("accepted").select(
        "symbol", data_file("company").alias("file_name")
    )
    features = build_vendor_features(*filter_feeds(accepted)).join(accepted, "symbol")
    invalid_date_rows = feeds.undated_rows(
        **dict(zip(("bars", "indicators"), filter_feeds(verdicts)))
    )
    run_concurrently(
        spark,
        lambda: write_feature_files(features, path),
        lambda: Table(spark, f"{out}/refresh_quarantine", ["symbol"]).upsert(
            invalid_date_rows, replaced=verdicts
        ),
    )

    stored_features = read_feature_files(spark, path, dict(features.dtypes))
    outcome = (
        F.when(F.col("accepted"), "refreshed")
        .when(F.col("reason") != "no_bar", "kept")
        .otherwise("untouched")
    )
    return stored_features.join(
        verdicts.select("symbol", "accepted", "reason", "failed_column"),
        "symbol",
        "left",
    ).select(
        "symbol",
        company_from_data_file("file_name").alias("company"),
        "bar_date",
        *FEATURE_COLUMNS,
        outcome.alias("outcome"),
        "failed_column",
    )

"""Ingestion jobs that load the landed market-data feeds into bar and feature tables."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.names import data_file
from closebell.learning.examples import CUTOFF
from closebell.operators import feeds, gate
from closebell.operators.directory import with_company
from closebell.operators.features import (
    FEATURE_COLUMNS,
    broker_features,
    build_vendor_features,
)
from closebell.operators.series import get_latest_rows
from closebell.session import (
    joining_in_place,
    materialize,
    resolve_output_dir,
    run_concurrently,
)
from closebell.sources.feature_files import write_feature_files
from closebell.sources.feed_history import FeedHistory
from closebell.sources.intake import IncrementalFileTracker
from closebell.sources.landed import symbol_filter, read_landed, read_vendor_feeds
from closebell.sources.schemas import (
    BAR_KEY,
    NUMERIC_COMPRESSION_OPTIONS,
    PRICES,
    VENDOR_FEEDS,
)
from closebell.sources.tables import Table
from closebell.streaming.replay import assign_range_bucket


class PublishedTables(NamedTuple):
    """Output tables of the ingest stage."""

    verdicts: Table
    features: Table
    newest: Table
    rejected: Table
    quarantined: Table

    def accepted(self, table: Table) -> DataFrame:
        """Return the rows of ``features`` or ``newest`` for stocks that passed the quality gate in the latest run."""
        return table.read().join(
            self.verdicts.read().filter("accepted"), "symbol", "left_semi"
        )


def publish_vendor_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce_bounds: bool = True,
    ranges: tuple[gate.PriceRange, ...] = (),
) -> DataFrame:
    """Build labelled features and publish them for each stock whose latest bar passes the quality gate.

    ``ranges`` overrides the bounds of individual price columns, e.g. ``high_px=1:9000``. Writes ``features`` (rejected
    stocks keep their previously published rows), ``rejected_symbols`` and ``quarantined_rows`` (rows with unparseable
    dates). Returns the feature rows of the accepted stocks.

    Later runs are incremental: they read only newly landed files and the stored history of the affected stocks.
    ``stock_verdicts`` tracks each stock's feed version, and ``newest_features`` its published version. If a processed
    file has been modified or deleted, all files are reprocessed to keep the output consistent with the landed data.
    """
    published = publish_features(
        spark, data_dir, resolve_output_dir(spark, output_dir), enforce_bounds, ranges
    )
    return published.accepted(published.features)


def publish_features(
    spark: SparkSession,
    data_dir: str,
    out: str,
    enforce_bounds: bool = True,
    ranges: Sequence[gate.PriceRange] = (),
) -> PublishedTables:
    """Run the ingest stage shared by several jobs and return its output tables."""
    table_names = (
        "stock_verdicts",
        "features",
        "newest_features",
        "rejected_symbols",
        "quarantined_rows",
    )
    tables = PublishedTables(
        *(
            Table(
                spark,
                f"{out}/{name}",
                ["symbol"],
                write_options=NUMERIC_COMPRESSION_OPTIONS,
            )
            for name in table_names
        )
    )
    file_tracker = IncrementalFileTracker(
        spark, data_dir, f"{out}/absorbed_feed_files", VENDOR_FEEDS
    )
    if not file_tracker.only_grew:
        file_tracker.start_over()
    bars, indicators = (
        FeedHistory(spark, f"{out}/{feed}_history", feed) for feed in VENDOR_FEEDS
    )
    run_concurrently(
        spark,
        lambda: bars.absorb(file_tracker),
        lambda: indicators.absorb(file_tracker),
    )

    stock_states = feeds.update_stock_states(
        bars.added,
        indicators.added,
        tables.verdicts.read() if file_tracker.only_grew else None,
    )
    stock_states = with_company(
        stock_states, read_landed(spark, data_dir, "symbol_directory", optional=True)
    )
    run_concurrently(
        spark,
        lambda: tables.verdicts.overwrite(
            gate.with_verdict(stock_states, enforce_bounds, ranges)
        ),
        lambda: _quarantine_invalid_dates(
            file_tracker, tables.quarantined, bars=bars, indicators=indicators
        ),
    )
    verdicts = tables.verdicts.read()
    rejected = verdicts.filter("not accepted").select(
        *BAR_KEY, "reason", "zero_column", *gate.VIOLATION_FIELDS
    )
    run_concurrently(
        spark,
        lambda: _publish_changed(
            verdicts.filter("accepted"), [bars, indicators], tables, out
        ),
        lambda: tables.rejected.overwrite(rejected),
        file_tracker.confirm,
    )
    return tables


def _quarantine_invalid_dates(
    file_tracker: IncrementalFileTracker, table: Table, **histories: FeedHistory
) -> None:
    """Quarantine new rows with unparseable dates. Feeds with an invalid-date count of zero are not rescanned."""
    candidates_by_feed = {
        name: file_tracker.new_rows(history.feed).filter(
            F.lit(history.undated_rows > 0)
        )
        for name, history in histories.items()
    }
    invalid_date_rows = feeds.undated_rows(**candidates_by_feed)
    if not file_tracker.only_grew:
        table.overwrite(invalid_date_rows)
    elif any(history.undated_rows for history in histories.values()):
        table.append_new(
            invalid_date_rows, invalid_date_rows.columns, rising="fetched_at"
        )


def _publish_changed(
    accepted: DataFrame,
    histories: Sequence[FeedHistory],
    tables: PublishedTables,
    out: str,
) -> None:
    """Upsert features for stocks with an unpublished version, marking it as published only after the write succeeds."""
    changed_stocks = accepted.select("symbol", "company", "version")
    if tables.newest.exists():
        changed_stocks = materialize(
            changed_stocks.join(
                tables.newest.read(), changed_stocks.columns, "left_anti"
            ),
            out,
        )
        if changed_stocks.isEmpty():
            return
        bars, indicators = (history.of_stocks(changed_stocks) for history in histories)
    else:
        # A new history has one row per stock and day, so hot symbols cause no skew and all steps can share one shuffle.
        bars, indicators = (
            history.read().repartition("symbol") for history in histories
        )
    features = build_vendor_features(bars, indicators).join(changed_stocks, "symbol")
    features = features.select("symbol", "company", "bar_date", *FEATURE_COLUMNS)
    with joining_in_place(features.sparkSession):
        tables.features.upsert(features.sortWithinPartitions(*BAR_KEY))
    # Missing closes are filled, so next_close is null only in each stock's latest row.
    latest_features = tables.features.read_last_write().filter("next_close is null")
    tables.newest.upsert(latest_features.join(changed_stocks.drop("company"), "symbol"))


def extract_training_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    symbols: tuple[str, ...] | None = None,
) -> DataFrame:
    """Export vendor features up to the cutoff as training CSVs with German headers, for ``symbols`` (default: all).

    Files are written to ``training_files`` as ``symbol=<symbol>/data_<company>.csv``, so stocks with the same company
    name do not collide. Other stocks' files are left unchanged. Stocks that fail the quality gate are flagged as
    ``warned`` but still exported. The same rows are written to the ``training_history`` table.
    """
    out = resolve_output_dir(spark, output_dir)
    # Apply the cutoff last: the quality gate and the final label both need the bars after it.
    features = gate.with_stock_verdict(
        build_vendor_features(*read_vendor_feeds(spark, data_dir, symbols))
    )
    features_with_company = with_company(
        features.filter(F.col("bar_date") <= cutoff),
        read_landed(spark, data_dir, "symbol_directory"),
    )
    training_rows = features_with_company.select(
        "symbol",
        data_file("company").alias("file_name"),
        "bar_date",
        *FEATURE_COLUMNS,
        F.expr("not accepted as warned"),
    )
    history = _overwrite_symbols(training_rows, f"{out}/training_history", symbols)
    write_feature_files(
        history.drop("warned"), f"{out}/training_files", symbol_filter(symbols)
    )
    return history


def extract_broker_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = date(2023, 1, 1),
    end: date = date(2024, 8, 16),
    symbols: tuple[str, ...] | None = None,
) -> DataFrame:
    """Compute indicators and labels for the broker bars in a date range, and export one CSV per stock.

    Writes the CSVs to ``broker_files`` and the same rows to the ``broker_features`` table. ``warnings`` lists stocks
    with no bars in the range or an out-of-bounds price on their last one. If ``symbols`` is given, all other stocks
    are left unchanged.
    """
    if start > end:
        raise ValueError(f"The range starts on {start}, after its end on {end}")
    out = resolve_output_dir(spark, output_dir)
    bars = read_landed(spark, data_dir, "broker_bars").filter(symbol_filter(symbols))
    bars_in_range = feeds.broker_bars_between(bars, start, end)
    features = _overwrite_symbols(
        broker_features(bars_in_range), f"{out}/broker_features", symbols
    )

    latest_bars = get_latest_rows(
        features.select(*BAR_KEY, *PRICES), ["symbol"], ["bar_date"]
    )
    warning = F.when(F.isnull("bar_date"), "no_bars_in_range").when(
        ~gate.in_bounds(), "out_of_bounds"
    )
    stock_warnings = (
        bars.select("symbol")
        .distinct()
        .join(latest_bars, "symbol", "left")
        .select(*BAR_KEY, warning.alias("warning"))
    )
    export_rows = features.withColumn("file_name", data_file("symbol"))
    run_concurrently(
        spark,
        lambda: write_feature_files(
            export_rows, f"{out}/broker_files", symbol_filter(symbols)
        ),
        lambda: _overwrite_symbols(
            stock_warnings.filter("warning is not null"), f"{out}/warnings", symbols
        ),
    )
    return features


def _overwrite_symbols(
    rows: DataFrame, path: str, symbols: Sequence[str] | None
) -> DataFrame:
    """Overwrite a table's rows for ``symbols``, or the whole table if it is None, and return the written rows."""
    table = Table(rows.sparkSession, path, ["symbol"])
    if symbols is None or not table.exists():
        return table.overwrite(rows).read()
    return table.upsert(
        rows, table.read().filter(symbol_filter(symbols)).select("symbol").distinct()
    ).read_last_write()


def unify_bar_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the vendor and broker bars and union them under a common schema.

    Writes ``unified_bars``. Vendor rows with unparseable dates go to ``quarantined_bars``.
    """
    out = resolve_output_dir(spark, output_dir)
    vendor_bars = read_landed(spark, data_dir, "vendor_bars")
    broker_bars = read_landed(spark, data_dir, "broker_bars")
    unified_table = Table(spark, f"{out}/unified_bars")
    run_concurrently(
        spark,
        lambda: unified_table.overwrite(feeds.unified_bars(vendor_bars, broker_bars)),
        lambda: Table(spark, f"{out}/quarantined_bars").overwrite(
            feeds.undated_rows(bars=vendor_bars)
        ),
    )
    return unified_table.read()


def upsert_vendor_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, merges: int = 2
) -> DataFrame:
    """Upsert refetched histories into the ``bars`` table, applying and counting corrections.

    Fetches are applied oldest first in ``merges`` batches. Each batch commits only the days it changes, so an
    interrupted backfill keeps its progress, and reapplying a fetch is a no-op.
    """
    table = Table(spark, f"{resolve_output_dir(spark, output_dir)}/bars", BAR_KEY)
    fetched_bars = read_landed(spark, data_dir, "vendor_bars")
    batch_col = assign_range_bucket(fetched_bars, "fetched_at", merges)
    for batch_id in range(merges):
        table.upsert(
            feeds.compute_bar_revisions(
                fetched_bars.filter(batch_col == batch_id),
                table.read() if table.exists() else None,
            )
        )
    return table.read()


def backfill_windows(
    spark: SparkSession, data_dir: str, days: int = feeds.REQUEST_DAYS
) -> DataFrame:
    """Split each stock's history into broker request windows and count the landed bars in each."""
    return feeds.build_request_windows(
        read_landed(spark, data_dir, "broker_bars"), days
    )

"""Clean and deduplicate raw vendor and broker feeds into one bar per symbol and date."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.dates import offset_date, parse_iso_date, utc_date
from closebell.operators.series import (
    with_pushdown_barrier,
    get_last_n_bars,
    get_latest_rows,
    nullify_non_finite,
    union_all,
)
from closebell.sources.schemas import (
    BAR_KEY,
    BAR_VALUES,
    BROKER_VALUES,
    FETCH_KEY,
    INDICATORS,
    PRICES,
)

REQUEST_DAYS = 1000

# A valid date has exactly one string representation, so vendor rows are grouped and joined on the raw string and only
# the remaining rows are parsed.
VENDOR_DAY = ["symbol", "day_text"]


def filter_valid_dates(vendor_rows: DataFrame) -> DataFrame:
    """Parse ``day_text`` into ``bar_date`` and drop vendor rows with an invalid date."""
    return with_pushdown_barrier(
        vendor_rows, "bar_date", parse_iso_date("day_text")
    ).filter("bar_date is not null")


def undated_rows(**vendor_feeds: DataFrame) -> DataFrame:
    """Return rows with an unparseable date, keeping all columns and adding the source ``feed`` name."""
    combined = union_all(
        df.withColumn("feed", F.lit(feed_name))
        for feed_name, df in vendor_feeds.items()
    )
    return combined.filter(parse_iso_date("day_text").isNull()).withColumn(
        "reason", F.lit("bad_date")
    )


def deduplicate_vendor_bars(vendor_bars: DataFrame) -> DataFrame:
    """Keep the most recently fetched vendor bar per symbol and date, with the source row count in ``deliveries``."""
    bars = get_latest_rows(
        vendor_bars, VENDOR_DAY, ["fetched_at"], F.count("*").alias("deliveries")
    )
    return nullify_non_finite(filter_valid_dates(bars), BAR_VALUES)


def deduplicate_broker_bars(
    broker_bars: DataFrame, value_columns: Sequence[str] = BROKER_VALUES
) -> DataFrame:
    """Keep the latest broker bar per symbol and UTC date, with the source row count in ``deliveries``."""
    dated_bars = broker_bars.select(
        "symbol",
        utc_date("bar_ts").alias("bar_date"),
        "bar_ts",
        "received_at",
        *value_columns,
    )
    latest_bars = get_latest_rows(
        dated_bars, BAR_KEY, ["bar_ts", "received_at"], F.count("*").alias("deliveries")
    )
    double_columns = [
        name for name, data_type in dated_bars.dtypes if data_type == "double"
    ]
    return nullify_non_finite(
        latest_bars.select(*BAR_KEY, *value_columns, "deliveries"), double_columns
    )


def get_recent_broker_bars(broker_bars: DataFrame, num_bars: int) -> DataFrame:
    """Return prices for each symbol's last ``num_bars`` daily broker bars, ranked newest first in ``age``."""
    dated_bars = broker_bars.select(
        "symbol", utc_date("bar_ts").alias("bar_date"), "bar_ts", "received_at", *PRICES
    )
    return nullify_non_finite(
        get_last_n_bars(dated_bars, "bar_date", ["bar_ts", "received_at"], num_bars),
        PRICES,
    )


def broker_bars_between(broker_bars: DataFrame, start: date, end: date) -> DataFrame:
    """Filter raw broker bars to an inclusive UTC date range, using a predicate that is pushed down to the scan."""
    bounds = datetime.combine(start, time.min, UTC), datetime.combine(
        end, time.max, UTC
    )
    return broker_bars.filter(F.col("bar_ts").between(*bounds))


def get_latest_bar_per_fetch(vendor_bars: DataFrame) -> DataFrame:
    """Return the latest raw bar per fetch. All bar values are null if the fetch has no valid date."""
    dated_bars = vendor_bars.select(
        *FETCH_KEY, parse_iso_date("day_text").alias("bar_date"), *BAR_VALUES
    )
    return get_latest_rows(dated_bars, FETCH_KEY, ["bar_date"]).withColumn(
        "day_text", F.col("bar_date").cast("string")
    )


def get_latest_vendor_bars(vendor_bars: DataFrame) -> DataFrame:
    """Return the latest bar per symbol without shuffling the full history."""
    latest_per_fetch = get_latest_bar_per_fetch(vendor_bars).filter(
        "bar_date is not null"
    )
    latest_bars = get_latest_rows(
        latest_per_fetch, ["symbol"], ["bar_date", "fetched_at"]
    )
    return nullify_non_finite(latest_bars, BAR_VALUES)


def pivot_indicators(
    vendor_indicators: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Pivot indicators into columns, keeping the latest reading of each per symbol and ``day_text``.

    ``has_<indicator>`` distinguishes a null reading from one that was never received.
    """
    series_filters = {name: f"series_name = '{name.upper()}'" for name in indicators}
    readings = vendor_indicators.filter(" or ".join(series_filters.values()))
    pivoted = readings.groupBy(*VENDOR_DAY).agg(
        *(
            F.expr(
                f"max_by(reading, fetched_at) filter (where {series_filters[name]}) as {name}"
            )
            for name in indicators
        ),
        *(
            F.expr(f"bool_or({series_filters[name]}) as has_{name}")
            for name in indicators
        ),
    )
    return nullify_non_finite(pivoted, indicators)


def get_readings_for_bars(bars: DataFrame, vendor_indicators: DataFrame) -> DataFrame:
    """Semi-join raw readings to a few bars per symbol. Store or cache ``bars`` first so Spark knows it is small."""
    return vendor_indicators.join(bars, VENDOR_DAY, "left_semi")


def compute_feed_versions(*vendor_feeds: DataFrame) -> DataFrame:
    """Compute a ``version`` checksum over each symbol's rows. Partial aggregation avoids shuffling individual rows."""
    row_hashes = union_all(
        feed.select("symbol", F.xxhash64(*_null_safe_hash_inputs(feed)).alias("hash"))
        for feed in vendor_feeds
    )
    version = F.xxhash64(
        F.count("*"), F.bit_xor("hash"), F.sum(F.shiftright("hash", 40))
    )
    return row_hashes.groupBy("symbol").agg(version.alias("version"))


def update_stock_states(
    new_bars: DataFrame,
    new_indicators: DataFrame,
    previous_states: DataFrame | None = None,
) -> DataFrame:
    """Merge new rows with previous states to get the latest prices and feed ``version`` of each symbol with a bar."""
    latest_bars = get_latest_vendor_bars(new_bars).select(
        *BAR_KEY, "fetched_at", *PRICES
    )
    versions = compute_feed_versions(new_bars, new_indicators)
    if previous_states is not None:
        latest_bars = get_latest_rows(
            latest_bars.union(previous_states.select(*latest_bars.columns)),
            ["symbol"],
            ["bar_date", "fetched_at"],
        )
        # Chain the hashes: with XOR, rows replayed after a restart would revert the version to its previous value.
        chained_version = F.expr(
            "if(count(*) = 1, min(version), xxhash64(min(version), max(version))) as version"
        )
        versions = (
            versions.union(previous_states.select(*versions.columns))
            .groupBy("symbol")
            .agg(chained_version)
        )
    return latest_bars.join(versions, "symbol")


def join_indicators(
    bars: DataFrame,
    vendor_indicators: DataFrame,
    indicators: Sequence[str] = INDICATORS,
) -> DataFrame:
    """Left-join indicator readings to vendor bars on symbol and date. Unmatched readings are dropped."""
    readings = pivot_indicators(vendor_indicators, indicators).select(
        *VENDOR_DAY, *indicators
    )
    return bars.join(readings, VENDOR_DAY, "left")


def unified_bars(vendor_bars: DataFrame, broker_bars: DataFrame) -> DataFrame:
    """Union both feeds using the broker schema, with one row per feed, symbol and date."""
    integer_volume = F.expr("if(volume < pow(2, 63), try_cast(volume as bigint), null)")
    vendor = deduplicate_vendor_bars(vendor_bars).select(
        F.lit("vendor").alias("feed"),
        *BAR_KEY,
        *PRICES,
        integer_volume.alias("volume"),
        "deliveries",
    )
    broker = deduplicate_broker_bars(broker_bars).select(
        F.lit("broker").alias("feed"), "*"
    )
    return broker.unionByName(vendor, allowMissingColumns=True)


def compute_bar_revisions(
    vendor_bars: DataFrame, stored_revisions: DataFrame | None = None
) -> DataFrame:
    """Return the updated state of each bar affected by the fetches, with cumulative version and correction counts.

    ``stored_revisions`` holds previous results. Versions no newer than the stored one are skipped as already
    processed, so replaying a fetch is idempotent but fetches must arrive in chronological order.
    """
    versions = nullify_non_finite(
        filter_valid_dates(vendor_bars.distinct()), BAR_VALUES
    ).withColumn("bar", F.struct(*BAR_VALUES))
    if stored_revisions is None:
        versions = versions.selectExpr(
            "*",
            "null as known",
            "null as first_fetched_at",
            "0 as versions",
            "0 as corrections",
        )
    else:
        stored_bars = stored_revisions.withColumn("known", F.struct(*BAR_VALUES)).drop(
            *BAR_VALUES
        )
        versions = versions.join(stored_bars, list(BAR_KEY), "left")
        versions = versions.filter(
            "last_fetched_at is null or fetched_at > last_fetched_at"
        )
    previous_bar = F.coalesce(
        F.lag("bar").over(Window.partitionBy(*BAR_KEY).orderBy("fetched_at")), "known"
    )
    return (
        versions.withColumn("corrected", F.col("bar") != previous_bar)
        .groupBy(*BAR_KEY)
        .agg(
            *(F.expr(f"max_by({name}, fetched_at) as {name}") for name in BAR_VALUES),
            F.expr("min(coalesce(first_fetched_at, fetched_at)) as first_fetched_at"),
            F.expr("max(fetched_at) as last_fetched_at"),
            F.expr("zeroifnull(max(versions)) + count(*) as versions"),
            F.expr("zeroifnull(max(corrections)) + count_if(corrected) as corrections"),
        )
    )


def build_request_windows(
    broker_bars: DataFrame, days: int = REQUEST_DAYS
) -> DataFrame:
    """Split each symbol's date range into windows that end ``days`` after they start, and count the bars in each."""
    symbol_window = Window.partitionBy("symbol")
    daily_counts = broker_bars.groupBy(
        "symbol", utc_date("bar_ts").alias("bar_date")
    ).count()
    non_empty_windows = (
        daily_counts.withColumns(
            {
                "first_date": F.min("bar_date").over(symbol_window),
                "last_date": F.max("bar_date").over(symbol_window),
            }
        )
        .withColumn(
            "filled_no",
            F.expr(f"int(datediff(bar_date, first_date) div {days + 1}) + 1"),
        )
        .groupBy("symbol", "first_date", "last_date", "filled_no")
        .agg(F.sum("count").alias("deliveries"), F.count("*").alias("bar_days"))
    )
    # Fill gaps by exploding each non-empty window into itself and the empty windows directly before it.
    request_windows = (
        non_empty_windows.withColumn(
            "previous_no",
            F.lag("filled_no", default=0).over(symbol_window.orderBy("filled_no")),
        )
        .withColumn(
            "window_no", F.expr("explode(sequence(previous_no + 1, filled_no))")
        )
        .withColumn(
            "start_date", F.expr(f"date_add(first_date, (window_no - 1) * {days + 1})")
        )
    )
    return request_windows.select(
        "symbol",
        "window_no",
        "start_date",
        offset_date("start_date", days, "last_date").alias("end_date"),
        F.expr("if(window_no = filled_no, deliveries, 0) as deliveries"),
        F.expr("if(window_no = filled_no, bar_days, 0) as bar_days"),
    )


def _null_safe_hash_inputs(df: DataFrame) -> list[Column]:
    """Return each column and its null flag. Hashes skip nulls and would otherwise miss values that switch columns."""
    return [expr for name in df.columns for expr in (F.col(name), F.isnull(name))]

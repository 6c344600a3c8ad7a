"""Validate, publish and score vendor fetches as they arrive. Each fetch must be fully contained in a single file."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.learning.scoring import score_bars
from closebell.learning.serving_models import ServingModelCache
from closebell.operators.features import build_filled_features
from closebell.operators.feeds import (
    VENDOR_DAY,
    get_readings_for_bars,
    deduplicate_vendor_bars,
)
from closebell.operators.gate import fetch_verdicts
from closebell.operators.series import get_latest_rows
from closebell.session import cached, resolve_output_dir, run_concurrently
from closebell.sources.feed_history import FeedHistory
from closebell.sources.schemas import BAR_FEATURES, BAR_KEY, BAR_VALUES, FETCH_KEY
from closebell.sources.tables import Table
from closebell.streaming.replay import BACKFILL_BATCHES, backfill, start


def stream_gated_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Validate each incoming vendor fetch and replace its symbol's published bars only if it passes."""
    out = resolve_output_dir(spark, output_dir)
    inbox = f"{out}/inbox/published_bars"
    backfill(
        spark,
        data_dir,
        "vendor_bars",
        "fetched_at",
        inbox,
        batches,
        lambda bars: start_gated_publish(bars, out),
    )
    return _published_table(spark, out).read()


def start_gated_publish(
    vendor_bars: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each symbol's latest accepted fetch into ``published_bars``.

    ``fetch_verdicts`` records the validation results of every micro-batch, including rejection reasons.
    ``published_fetches`` stores a high-water mark per symbol, so a late-arriving fetch cannot overwrite a newer one.
    """
    spark = vendor_bars.sparkSession
    published_bars = _published_table(spark, out)
    verdicts_table = Table(spark, f"{out}/fetch_verdicts")
    published_fetches = Table(
        spark, f"{out}/published_fetches", ["symbol"], bucket_by=["symbol"]
    )
    published_fetches.declare(vendor_bars.select(*FETCH_KEY))

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            fetch_verdicts(batch_df).select(
                *FETCH_KEY, "bar_date", "accepted", "reason"
            )
        ) as verdicts:
            verdicts_table.append_batch(verdicts, batch_id)
            latest = (
                verdicts.filter("accepted")
                .groupBy("symbol")
                .agg(F.max("fetched_at").alias("fetched_at"))
            )
            if published_fetches.exists():
                existing = published_fetches.read_matching(latest).withColumnRenamed(
                    "fetched_at", "published_at"
                )
                latest = latest.join(existing, "symbol", "left").filter(
                    "(fetched_at < published_at) is not true"
                )
            # Write the high-water marks first, so a replayed batch finds its own fetches there and republishes them.
            published_fetches.upsert(latest.select(*FETCH_KEY))
        bars = deduplicate_vendor_bars(
            batch_df.join(
                published_fetches.read_last_write(), list(FETCH_KEY), "left_semi"
            )
        )
        published_bars.upsert(bars.select(*BAR_KEY, *BAR_VALUES, "fetched_at"))

    return start(
        vendor_bars.writeStream.foreachBatch(publish_batch),
        f"{out}/checkpoints/published_bars",
        every,
    )


def stream_score_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Score the latest bar of each incoming fetch with every deployed model and log each prediction exactly once."""
    out = resolve_output_dir(spark, output_dir)
    inbox = f"{out}/inbox/streamed_log"
    start_query = partial(
        start_scoring, data_dir=data_dir, out=out, store_dir=store_dir
    )
    backfill(spark, data_dir, "vendor_bars", "fetched_at", inbox, batches, start_query)
    return (
        _log_table(spark, out)
        .read()
        .select("model_name", "team", *BAR_KEY, "fetched_at", "close_px", "prediction")
    )


def start_scoring(
    vendor_bars: DataFrame,
    data_dir: str,
    out: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append predictions and their features to ``streamed_log``, using the earliest accepted fetch per model and day.

    A running query picks up indicator readings and models added after it started. Both are bucketed by symbol, in
    ``streamed_readings`` and ``serving_models``, so a micro-batch reads only the buckets for its own symbols.
    """
    spark = vendor_bars.sparkSession
    log_table = _log_table(spark, out)
    history = FeedHistory(spark, f"{out}/streamed_readings", "vendor_indicators")
    model_cache = ServingModelCache(spark, f"{out}/serving_models", data_dir, store_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted = fetch_verdicts(batch_df).filter("accepted")
        bars = accepted.withColumn("earliness", -F.unix_micros("fetched_at"))
        with cached(get_latest_rows(bars, VENDOR_DAY, ["earliness"])) as earliest:
            # This action also gives Spark the actual batch size, so a small batch can be joined without a shuffle.
            days = earliest.agg(F.collect_set("day_text")).first()[0]
            if not days and log_table.exists():
                return
            models, _ = run_concurrently(
                spark,
                lambda: model_cache.of_stocks(earliest),
                lambda: history.follow(data_dir),
            )
            readings = history.of_stocks(earliest).filter(F.col("day_text").isin(days))
            scored = score_bars(
                models,
                build_filled_features(
                    earliest, get_readings_for_bars(earliest, readings)
                ),
            )
            if log_table.exists():
                existing = log_table.read().filter(
                    F.col("bar_date").isin([date.fromisoformat(day) for day in days])
                )
                scored = scored.join(existing, log_table.keys, "left_anti")
            log_table.append(
                scored.select(
                    "model_name",
                    "team",
                    *BAR_KEY,
                    "fetched_at",
                    *BAR_FEATURES,
                    "prediction",
                )
            )

    return start(
        vendor_bars.writeStream.foreachBatch(score_batch),
        f"{out}/checkpoints/streamed_log",
        every,
    )


def _published_table(spark: SparkSession, out: str) -> Table:
    return Table(spark, f"{out}/published_bars", ["symbol"])


def _log_table(spark: SparkSession, out: str) -> Table:
    return Table(spark, f"{out}/streamed_log", ["model_name", "bar_date"])

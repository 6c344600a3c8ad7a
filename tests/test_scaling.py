"""Tests for query plan properties that matter only on large or skewed data."""

import re
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F

from closebell.cli import jobs
from closebell.learning.scoring import score_bars
from closebell.learning.store import read_models
from closebell.operators import feeds
from closebell.operators.features import build_latest_vendor_features
from closebell.operators.skew import (
    salted_join,
    join_skewed,
    salt_join_inputs,
    with_distributed_row_number,
)
from closebell.plans import monitoring, serving, trading
from closebell.sources.files import Folder
from closebell.sources.landed import read_landed, read_vendor_feeds
from closebell.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.rows import day

REPORT_JOBS = [
    name for name, job in jobs().items() if "output_dir" not in job.__annotations__
]


@contextmanager
def settings(spark, values: dict[str, str]):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def get_physical_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) as key"
    )


def assert_scalable(plan: str) -> None:
    assert not re.search("Cartesian|Broadcast|BatchEvalPython|rangepartitioning", plan)
    for exchange in re.findall(r"Exchange SinglePartition.*\n.*", plan):
        assert "partial_" in exchange


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_plans_avoid_cross_joins_forced_broadcasts_and_row_udfs(
    spark, sample_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_scalable(get_physical_plan(jobs()[name](spark, sample_dir)))


def test_commit_plans_avoid_cross_joins_forced_broadcasts_and_row_udfs(
    spark, awkward_dir, out, monkeypatch, no_shared_folder
):
    original_commit = Table._commit

    def check_plan_and_commit(table, df, kind):
        assert_scalable(df._jdf.queryExecution().executedPlan().toString())
        return original_commit(table, df, kind)

    monkeypatch.setattr(Table, "_commit", check_plan_and_commit)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda name: jobs()[name](spark, awkward_dir, f"{out}/{name}"),
                jobs().keys() - REPORT_JOBS,
            )
        )


def test_indicators_are_filtered_to_latest_bars_before_aggregation(spark, sample_dir):
    plan = get_physical_plan(serving.scoring_payloads(spark, sample_dir))
    assert (
        plan.index("partial_max_by(reading")
        < plan.index("LeftSemi")
        < plan.index("vendor_indicators")
    )


@pytest.mark.parametrize(
    "job", [serving.score_full_history, serving.evaluate_saved_models]
)
def test_weights_are_scanned_once(spark, sample_dir, job):
    assert (
        len(
            re.findall(
                "ReadSchema: .*layers:", get_physical_plan(job(spark, sample_dir))
            )
        )
        == 1
    )


def test_scoring_join_broadcasts_bars_not_weights(spark, sample_dir):
    models_df = read_models(spark, sample_dir)
    bars_df = build_latest_vendor_features(*read_vendor_feeds(spark, sample_dir))
    assert re.findall(
        r"BroadcastHashJoin .*, (\w+), (Build\w+)",
        get_physical_plan(score_bars(models_df, bars_df)),
    )[0] == ("LeftOuter", "BuildRight")


def test_scans_prune_columns_and_push_down_date_filters(spark, sample_dir):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(monitoring.error_tails(spark, sample_dir)),
    ).group(1)
    assert re.findall(r"(\w+):", read_schema) == [
        "entry_id",
        "team",
        "model_name",
        "symbol",
        "bar_date",
        "close_px",
        "prediction",
    ]
    assert "vwap" not in get_physical_plan(
        trading.close_as_of_log_dates(spark, sample_dir)
    )
    in_range_df = feeds.broker_bars_between(
        read_landed(spark, sample_dir, "broker_bars"), day(0), day(9)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(bar_ts.*LessThanOrEqual\(bar_ts",
        get_physical_plan(in_range_df),
    )


def test_join_skewed_lets_aqe_split_skewed_partition(spark):
    df = make_skewed_df(spark, 60_000)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_skewed(df, df.groupBy("key").count(), "key", "left")
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_salted_join_bounds_bucket_size_and_matches_plain_join(spark):
    skewed_df = make_skewed_df(spark, 6000)
    lookup_df = spark.range(1500).selectExpr("id % 500 as key", "id as item")
    salted_df, replicated_df = salt_join_inputs(
        skewed_df, lookup_df, "key", "id", lane_size=50
    )
    assert salted_df.groupBy("key", "lane").count().agg(F.max("count")).first()[0] < 100
    assert replicated_df.count() == 1500 + 3 * 40
    assert_same_rows(
        salted_join(skewed_df, lookup_df, "key", "id", lane_size=50),
        skewed_df.join(lookup_df, "key"),
    )


def test_distributed_row_number_matches_window_row_number(spark):
    df = make_skewed_df(spark, 6000).withColumn("score", F.hash("id") % 100)
    expected_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("score", "id"))
    )
    result_df = with_distributed_row_number(
        df, ["key"], F.floor(F.col("score") / 10), ["score", "id"]
    )
    assert_same_rows(result_df.select(*expected_df.columns), expected_df)


def test_pickled_folder_works_on_executors_without_package_installed(spark, tmp_path):
    pickled_folder = cloudpickle.dumps(Folder.at(spark, str(tmp_path)))
    script = "import pickle, sys; sys.modules['closebell'] = None; pickle.load(sys.stdin.buffer).write('a', b'1')"
    subprocess.run([sys.executable, "-c", script], input=pickled_folder, check=True)
    assert (tmp_path / "a").read_bytes() == b"1"

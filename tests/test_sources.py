"""Tests for landed table readers, output tables and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from closebell.functions.dates import parse_iso_date
from closebell.session import resolve_output_dir, shared_folder
from closebell.sources import landed, tables
from closebell.sources.commits import list_live_commits
from closebell.sources.landed import read_landed, stream_landed
from closebell.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.rows import arrow_table, broker_bar, vendor_fetch_rows, make_table_df, values


def pairs(spark, *rows):
    return spark.sql(
        f"select * from values {', '.join(map(repr, rows))} as pairs(key, value)".replace(
            "None", "null"
        )
    )


def inject_failure(df):
    return df.withColumn(
        "value",
        F.when(F.col("value") < 0, F.col("value")).otherwise(
            F.raise_error(F.lit("stopped"))
        ),
    )


@pytest.mark.parametrize(
    ("table", "rows"),
    [
        (
            "vendor_bars",
            vendor_fetch_rows("A,B", [1.5, None, float("nan"), float("inf")]),
        ),
        (
            "broker_bars",
            [broker_bar("Ä", 0), broker_bar("B", 1, None, trade_count=2**62 + 1)],
        ),
    ],
)
def test_read_landed_unions_all_file_formats(spark, tmp_path, table, rows):
    batch_df = make_table_df(spark, table, rows)
    for file_format in ("parquet", "csv", "json"):
        batch_df.write.save(
            f"{tmp_path}/{table}.{file_format}", file_format, header=True
        )
    assert_same_rows(
        read_landed(spark, str(tmp_path), table), make_table_df(spark, table, rows * 3)
    )


def test_read_landed_reports_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no vendor_bars.parquet"):
        read_landed(spark, str(tmp_path), "vendor_bars")
    bars_df = make_table_df(spark, "vendor_bars", vendor_fetch_rows("A", [1.0]))
    bars_df.drop("close_px", "volume").write.parquet(f"{tmp_path}/vendor_bars.parquet")
    with pytest.raises(
        ValueError,
        match=r"vendor_bars lacks the required column\(s\): close_px, volume",
    ):
        read_landed(spark, str(tmp_path), "vendor_bars")


@pytest.mark.parametrize("short", range(3))
def test_missing_column_is_detected_in_any_file(
    spark, tmp_path, out, monkeypatch, short
):
    folder = tmp_path / "vendor_bars.parquet"
    bars = arrow_table("vendor_bars", vendor_fetch_rows("A", [1.0, None]))
    missing_column = ("close_px", "day_text", "fetched_at")[short]
    folder.mkdir()
    for i in range(3):
        pq.write_table(
            bars.drop_columns(missing_column) if i == short else bars,
            folder / f"batch {i}.parquet",
        )
    error_pattern = rf"vendor_bars lacks the required column\(s\): {missing_column} in .*{short}.parquet"
    for limit in (0, 3):
        monkeypatch.setattr(landed, "FOOTERS_WITHOUT_A_JOB", limit)
        with pytest.raises(ValueError, match=error_pattern):
            read_landed(spark, str(tmp_path), "vendor_bars")
    writer = stream_landed(spark, str(folder), "vendor_bars").writeStream.trigger(
        availableNow=True
    )
    with pytest.raises(Exception, match=error_pattern):
        writer.start(format="noop", checkpointLocation=out).awaitTermination()


def test_strict_date_parsing_reports_invalid_value(spark):
    with pytest.raises(Exception, match="Not a yyyy-MM-dd date: 2024-1-2"):
        pairs(spark, ("2024-01-02", 0), ("2024-1-2", 0)).select(
            parse_iso_date("key", strict=True)
        ).collect()


def test_upsert_replaces_all_rows_for_key_and_preserves_earlier_snapshots(spark, out):
    table = Table(spark, out, ["key"]).upsert(
        pairs(spark, ("a", 1), ("a", 2), ("b", 3))
    )
    snapshot_df = table.read()
    table.upsert(pairs(spark, ("a", 4), ("c", 5))).append(pairs(spark, ("a", 6)))
    assert values(Table(spark, out).read(), "key", "value") == [
        ("a", 4),
        ("a", 6),
        ("b", 3),
        ("c", 5),
    ]
    assert values(snapshot_df, "value") == [1, 2, 3]


@pytest.mark.parametrize("commits_per_merge", [2, 3, 12])
def test_column_update_persists_until_row_is_replaced(
    spark, out, monkeypatch, commits_per_merge
):
    monkeypatch.setattr(tables, "COMMITS_PER_MERGE", commits_per_merge)
    table = Table(spark, out, ["key"], heavy_rows=True)
    table.overwrite(
        spark.range(5_000).selectExpr(
            "string(id) as key", "0 as value", "md5(string(id)) as note"
        )
    )
    table.update(pairs(spark, ("1", 1), ("2", 1), ("3", 1), ("absent", 1)), "value")
    table.update(pairs(spark, ("2", None), ("4", 2)), "value")
    table.upsert(
        pairs(spark, ("3", 3), ("new", 3)).withColumn("note", F.lit("x")),
        replaced=pairs(spark, ("4", 0)),
    )
    table.update(pairs(spark, ("new", 4), ("4", 4)), "value").update(
        pairs(spark, ("5", 5)), "value"
    )
    result_df = Table(spark, out).read()
    expected = [("1", 1, 32), ("2", None, 32), ("3", 3, 1), ("5", 5, 32), ("new", 4, 1)]
    assert (
        sorted(
            result_df.filter("not value <=> 0")
            .select("key", "value", F.length("note"))
            .collect()
        )
        == expected
    )
    assert result_df.count() == 5_000 and list_live_commits(spark, out)[0].endswith(
        "000000001-full"
    )


def test_repeated_upserts_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "COMMITS_PER_MERGE", 3)
    table = Table(spark, out, ["key"])
    for i in range(4):
        table.upsert(pairs(spark, ("same", i), (f"own {i}", i)))
    assert values(table.read(), "value") == [0, 1, 2, 3, 3]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


@pytest.mark.parametrize("write", ["append", "upsert"])
def test_compaction_bounds_live_commits_without_rewriting_large_commit(
    spark, out, monkeypatch, write
):
    monkeypatch.setattr(tables, "COMMITS_PER_MERGE", 3)
    table = Table(spark, out, ["key"]).overwrite(
        spark.range(20_000).selectExpr("string(id) as key", "hash(id) as value")
    )
    for i in range(12):
        if write == "append":
            table.append(pairs(spark, (f"new {i}", i)))
        else:
            table.upsert(
                pairs(spark, (f"new {i}", i)), replaced=pairs(spark, (str(i), 0))
            )
        assert (
            list_live_commits(spark, out)[0].endswith("000000001-full")
            and len(list_live_commits(spark, out)) <= 5
        )
    result_df = Table(spark, out).read()
    assert values(result_df.filter("key like 'new%'"), "value") == list(range(12))
    assert result_df.count() == {"append": 20_012, "upsert": 20_000}[write]


def test_append_batch_is_idempotent_and_key_lookup_prunes_buckets(spark, out):
    table = Table(spark, out, bucket_by=["key"])
    for batch_id in (0, 0, 1):
        table.append_batch(
            pairs(spark, *((key, batch_id) for key in "abcdefgh")), batch_id
        )
    assert table.read().count() == 16
    matching_buckets = {
        Path(file).parent.name
        for file in values(
            spark.read.parquet(out).filter("key = 'a'"), "_metadata.file_path"
        )
    }
    for file in Path(out).rglob("part-*"):
        if file.parent.name not in matching_buckets:
            # Corrupt the file so that the read fails if this bucket is not pruned.
            file.write_bytes(b"unreadable")
    assert values(table.read_matching(pairs(spark, ("a", 0))), "key", "value") == [
        ("a", 0),
        ("a", 1),
    ]


def test_append_new_skips_existing_rows(spark, out):
    table = Table(spark, out, ["key", "value"]).append_new(
        pairs(spark, ("a", 1), (None, 5))
    )
    table.append_new(pairs(spark, (None, 5), ("a", 6)), rising="value")
    assert values(table.read(), "key", "value") == [(None, 5), ("a", 1), ("a", 6)]


def test_partial_writes_are_not_visible_to_readers(spark, out):
    table = Table(spark, out, ["key"]).overwrite(pairs(spark, ("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(inject_failure(table.read()))
    # Simulate a process killed mid-commit by writing data files without a _SUCCESS marker.
    no_marker_writer = pairs(spark, ("a", 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{out}/commit=000000007-full")
    assert values(table.read(), "value") == [1]
    assert values(table.upsert(pairs(spark, ("b", 3))).read(), "value") == [1, 3]


def test_output_dir_defaults_to_unique_path_in_shared_folder(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_shared_folder_requires_checkpoint_dir_outside_local_mode():
    def make_stub_session(master: str) -> SimpleNamespace:
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert Path(shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))

"""Tests for training, tracking and deployment: runs are isolated and resumable, and deployment is explicit."""

import math
from itertools import count
from pathlib import Path

import pytest

from closebell.learning.examples import prepare_stored_series
from closebell.learning.scoring import score_histories
from closebell.learning.spec import load_spec
from closebell.learning.store import ModelStore, catalog
from closebell.plans import serving, tracking, training
from closebell.sources.folders import get_folder_size
from closebell.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.rows import (
    close_plus_bias_model,
    day,
    vendor_fetch_rows,
    make_table_df,
    make_timestamp,
    write_landed_tables,
    stored,
    values,
)

LINEAR_MODEL = "next_close_linear"
SINE_CLOSES = [20 + 5 * math.sin(offset / 4) for offset in range(60)]


def get_serving_model_names(spark, out: str) -> list[str]:
    return values(stored(spark, out, "models").filter("serving"), "model_name")


def test_interrupted_run_retrains_only_remaining_buckets(
    spark, tmp_path, out, monkeypatch
):
    data_dir = write_landed_tables(
        tmp_path / "data",
        vendor_bars=[
            bar
            for symbol in "ABCDEF"
            for bar in vendor_fetch_rows(symbol, SINE_CLOSES, first=-60)
        ],
    )
    original_commit, attempts = Table._commit, count()

    def fail_after_first_bucket(table, rows, kind):
        if isinstance(table, ModelStore) and (rows.isEmpty() or next(attempts)):
            raise InterruptedError
        return original_commit(table, rows, kind)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", fail_after_first_bucket)
        training.training_job(spark, data_dir, out, LINEAR_MODEL)
    assert 0 < stored(spark, out, "models").count() < 6

    training.training_job(spark, data_dir, out, LINEAR_MODEL)
    assert values(spark.read.parquet(f"{out}/models"), "symbol") == list("ABCDEF")
    assert (
        stored(spark, out, "runs").groupBy("started_at").count().first()["count"] == 6
    )


def test_serving_model_is_replaced_only_on_deployment(spark, tmp_path, out):
    monday_dir, tuesday_dir = (
        write_landed_tables(
            tmp_path / str(n),
            vendor_bars=vendor_fetch_rows("A", SINE_CLOSES[:n], first=-60),
        )
        for n in (59, 60)
    )
    training.training_job(spark, monday_dir, out, LINEAR_MODEL, deploy=True)
    (first_model_name,) = get_serving_model_names(spark, out)
    training.training_job(spark, monday_dir, out, LINEAR_MODEL, seed=7)
    assert get_serving_model_names(spark, out) == [first_model_name]
    training.training_job(spark, tuesday_dir, out, LINEAR_MODEL, deploy=True)
    model_names = values(stored(spark, out, "models"), "model_name")
    assert (
        model_names == values(stored(spark, out, "runs"), "model_name")
        and len(set(model_names)) == 3
    )
    assert get_serving_model_names(spark, out) == model_names[-1:]

    serving.deploy_models_job(spark, tuesday_dir, out, deploy=(first_model_name,))
    served_df = serving.serve_latest_predictions(
        spark, tuesday_dir, store_dir=f"{out}/models"
    )
    assert values(served_df, "model_name", "status") == [(first_model_name, "scored")]


def test_training_rejects_model_name_and_run_timestamp_collisions(spark, tmp_path, out):
    data_dir = write_landed_tables(
        tmp_path / "data", vendor_bars=vendor_fetch_rows("A", SINE_CLOSES, first=-60)
    )
    conflicting_model = close_plus_bias_model(
        f"trained_model_A_{load_spec(LINEAR_MODEL).model_type}_red_2024-01-01_19-00-00",
        "A",
    )
    ModelStore(spark, f"{out}/models").save(
        make_table_df(spark, "saved_models", [conflicting_model])
    )
    with pytest.raises(ValueError, match="that this run did not make"):
        training.training_job(
            spark, data_dir, out, LINEAR_MODEL, started_at=make_timestamp(0)
        )
    with pytest.raises(ValueError, match="choose another time"):
        training.training_job(
            spark, data_dir, out, LINEAR_MODEL, seed=7, started_at=make_timestamp(0)
        )


def test_deployment_requests_are_validated_individually_and_preserve_weights(
    spark, tmp_path, out
):
    models = [
        close_plus_bias_model("old", "A", 1.0, serving=False, team="RED"),
        close_plus_bias_model(
            "older", "A", 2.0, serving=False, trained_at=make_timestamp(-1)
        ),
        close_plus_bias_model("new", "A", 3.0, trained_at=make_timestamp(1)),
        close_plus_bias_model("broken", "B", serving=False, layers=None),
        close_plus_bias_model("stays", "B"),
        close_plus_bias_model("goes", "C"),
    ]
    data_dir = write_landed_tables(tmp_path / "data", saved_models=models)
    requests = {"deploy": ("old", "older", "broken", "absent"), "retire": ("goes",)}
    serving.deploy_models_job(spark, data_dir, out, **requests)
    assert values(
        stored(spark, out, "deployment"), "model_name", "outcome", "replaced_by"
    ) == [
        ("absent", "unknown", None),
        ("broken", "refused", None),
        ("goes", "retired", None),
        ("new", "retired", "old"),
        ("old", "deployed", None),
        ("older", "superseded", None),
        ("stays", "unchanged", None),
    ]
    serving.deploy_models_job(spark, data_dir, out, **requests)
    assert get_serving_model_names(spark, out) == ["old", "stays"]
    expected_df = make_table_df(spark, "saved_models", models).drop("serving")
    assert_same_rows(
        stored(spark, out, "models").select(*expected_df.columns), expected_df
    )
    served_df = serving.serve_latest_predictions(
        spark, data_dir, store_dir=f"{out}/models", model_names=("new",)
    )
    assert values(served_df, "status") == ["not_serving"]


def test_training_from_stored_features_fits_one_model_per_accepted_symbol_and_file(
    spark, tmp_path, out
):
    lines = [
        f"{day(offset - 50)},{close},{close * 2}"
        for offset, close in enumerate(SINE_CLOSES[:40])
    ]
    lines += [f"{day(-50)},1,5", f"{day(-49)},1,0", "never,1,1"]
    header = "Datum,Schluss,Schluss naechster Tag"
    lines_by_file = {
        "data/data_Alpha.csv": lines,
        "data/data_A.csv": lines[:30],
        "data/data_Short.csv": lines[:29],
    }
    data_dir = write_landed_tables(
        tmp_path / "data",
        vendor_bars=vendor_fetch_rows("A", [*SINE_CLOSES[:50], None, 9.0], first=-60)
        + vendor_fetch_rows("REJECTED", [*SINE_CLOSES, 0.0], first=-60),
        csv_files=[
            {"object_key": key, "body": "\n".join([header, *file_lines])}
            for key, file_lines in lines_by_file.items()
        ],
        symbol_directory=[{"symbol": "A", "company": "Alpha"}],
    )
    result_df = training.train_from_stored_features(spark, data_dir, out)
    assert values(
        result_df.groupBy("source", "series_key").count(),
        "source",
        "series_key",
        "count",
    ) == [
        ("file", "data/data_A.csv", 30),
        ("file", "data/data_Alpha.csv", 39),
        ("published", "A", 50),
    ]
    assert values(
        result_df.filter(f"source = 'file' and bar_date = '{day(-50)}'"), "label"
    ) == [5.0, 40.0]
    assert values(stored(spark, out, "skipped_symbols"), "series") == [
        "file:data/data_Short.csv"
    ]

    rerun_df = training.train_from_stored_features(
        spark, data_dir, out, (f"{out}/features", f"{out}/imported_features")
    )
    assert_same_rows(rerun_df, result_df)
    assert (
        spark.read.parquet(f"{out}/models").count()
        == stored(spark, out, "runs").count()
        == 3
    )
    series_filter = "series = 'file:data/data_Alpha.csv'"
    bars_df = prepare_stored_series(
        stored(spark, out, "imported_features"), load_spec(LINEAR_MODEL)
    ).filter(f"{series_filter} and phase is not null")
    rescored_df = score_histories(
        stored(spark, out, "models").filter(series_filter), bars_df, ["bar_date"]
    ).drop("symbol", "model_name")
    assert_same_rows(
        rescored_df,
        result_df.filter("series_key = 'data/data_Alpha.csv'").select(
            *rescored_df.columns
        ),
    )


def test_local_runs_are_ranked_with_uploaded_runs_and_failed_runs_are_tracked(
    spark, tmp_path, out
):
    uploaded_run = {
        "upload_id": 1,
        "run_id": "rival",
        "team": "Red",
        "company": "Alpha",
        "run_status": "FINISHED",
    }
    overflow_bars = vendor_fetch_rows(
        "C", [close * 1e306 for close in SINE_CLOSES], first=-60
    )
    data_dir = write_landed_tables(
        tmp_path / "data",
        vendor_bars=vendor_fetch_rows("A", SINE_CLOSES, first=-60)
        + vendor_fetch_rows("B", SINE_CLOSES, first=-60)
        + overflow_bars,
        symbol_directory=[{"symbol": "A", "company": "Alpha"}],
        training_runs=[
            uploaded_run
            | {
                "started_at": make_timestamp(0),
                "history": [("validation", "combined", "loss", [0.0])],
            }
        ],
    )
    runs = (
        training.train_and_track_runs(spark, data_dir, out)
        .orderBy("symbol", "validation_loss")
        .collect()
    )
    assert [(run.company, run.run_status, run.runs, run.is_best) for run in runs] == [
        *[("Alpha", "FINISHED", 3, False)] * 2,
        *[("B", "FINISHED", 2, True), ("B", "FINISHED", 2, False)],
        *[("C", "FAILED", 0, False)] * 2,
    ]
    assert (
        len({run.run_id for run in runs}) == len({run.model_name for run in runs}) == 6
    )
    for run in runs[:4]:
        assert (
            len(run.training_curve)
            == len(run.validation_curve)
            == min(100, run.best_epoch + 6)
        )
        assert (
            run.validation_curve[run.best_epoch]
            == run.validation_loss
            == min(run.validation_curve)
        )
    best_runs_df = tracking.best_run_per_stock(spark, data_dir, runs_dir=out)
    assert values(best_runs_df, "company", "run_id") == [
        ("Alpha", "rival"),
        ("B", runs[2].run_id),
    ]
    assert (
        len(
            set(
                values(
                    tracking.learning_curves(spark, data_dir, runs_dir=out), "run_id"
                )
            )
        )
        == 5
    )
    assert get_serving_model_names(spark, out) == []


def test_experiment_stages_examples_once_and_seeded_run_matches_standalone_run(
    spark, tmp_path, out
):
    data_dir = write_landed_tables(
        tmp_path / "data", vendor_bars=vendor_fetch_rows("A", SINE_CLOSES, first=-60)
    )
    runs_df = training.train_and_track_runs(
        spark, data_dir, out, "same_day_close", seeds=(1, 2, 1)
    )
    assert (
        values(runs_df, "seed") == [1, 2]
        and len(list(Path(out, "training_examples").iterdir())) == 1
    )
    phases = values(stored(spark, out, "models"), "predictions.phase")
    assert phases[0] != phases[1]

    training.training_job(spark, data_dir, out, "same_day_close", seed=2, buckets=1)
    assert values(stored(spark, out, "models"), "run_id") == values(runs_df, "run_id")
    with pytest.raises(ValueError, match="at least one seed"):
        training.train_and_track_runs(spark, data_dir, out, seeds=())


def test_unmapped_symbol_matching_company_name_gets_separate_model(
    spark, tmp_path, out
):
    bars = vendor_fetch_rows("ACME", SINE_CLOSES, first=-60) + vendor_fetch_rows(
        "ACMEF", SINE_CLOSES[::-1], first=-60
    )
    data_dir = write_landed_tables(
        tmp_path / "data",
        vendor_bars=bars,
        symbol_directory=[{"symbol": "ACMEF", "company": "ACME"}],
    )
    for seed in (1, 2, 1):
        predictions_df = training.training_job(
            spark, data_dir, out, LINEAR_MODEL, seed=seed, buckets=1
        )
        assert set(values(predictions_df, "symbol")) == {"ACME", "ACMEF"}
    model_names = values(stored(spark, out, "models"), "model_name")
    assert len(set(model_names)) == 4 and all(
        name.startswith("trained_model_ACME_linear_red_") for name in model_names
    )
    assert [
        f"trained_model_{name}"
        for name in values(stored(spark, out, "runs"), "run_name")
    ] == model_names


def test_stored_network_uses_less_than_four_bytes_per_parameter(spark, tmp_path, out):
    training.training_job(
        spark,
        write_landed_tables(
            tmp_path / "data",
            vendor_bars=vendor_fetch_rows("A", SINE_CLOSES, first=-60),
        ),
        out,
        buckets=1,
    )
    (n_parameters,) = values(
        catalog(ModelStore(spark, f"{out}/models").read()), "n_parameters"
    )
    assert get_folder_size(spark, f"{out}/models") < 4 * n_parameters


def test_model_store_round_trips_weights_exactly_alongside_double_precision_files(
    spark, out
):
    weights = [
        [0.5, -0.0],
        [0.1, 0.5],
        [1e300],
        [5e-324],
        [math.inf, math.nan],
        [None, 1.0],
        [None, 0.1],
        [],
        None,
    ]
    layer_cases = [[(weights, [0.25]), (None, [0.1]), None, ([], None)], [], None]
    models_df = make_table_df(
        spark,
        "saved_models",
        [
            close_plus_bias_model(str(n), "A", layers=layers)
            for n, layers in enumerate(layer_cases * 2)
        ],
    )
    Table(spark, out).overwrite(models_df.filter("model_name < '3'"))
    ModelStore(spark, out).save(models_df.filter("model_name >= '3'"))
    loaded_df = ModelStore(spark, out).read().select(models_df.columns)
    assert repr(loaded_df.orderBy("model_name").collect()) == repr(
        models_df.orderBy("model_name").collect()
    )

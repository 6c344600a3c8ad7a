"""Tests for model specs, network gradients, scoring and the model store."""

import json
from dataclasses import replace

import numpy as np
import pytest

from closebell.learning.numerics import backpropagate, forward
from closebell.learning.scoring import score_bars, score_histories
from closebell.learning.spec import DATE_PARTS, load_spec, parse_spec
from closebell.learning.store import ModelStore, deployed, read_models
from closebell.operators.features import build_latest_vendor_features
from closebell.plans import serving
from closebell.sources.landed import read_vendor_feeds
from tests.comparison import assert_same_rows
from tests.rows import (
    close_plus_bias_model,
    vendor_fetch_rows,
    make_table_df,
    write_landed_tables,
    stored,
    values,
)


def test_yaml_spec_accepts_german_column_names(tmp_path):
    pytest.importorskip("yaml")
    spec_path = tmp_path / "small.yaml"
    spec_path.write_text("""
        input_features: [{name: Datum, type: date}, {name: Umsatz, type: numerical}]
        output_features: [{name: Schlusskurs naechster Tag}]
        training: {epochs: 2, learning_rate: 1e-3}
        model: {type: small, layers: [{fc_size: 4, dropout: 0.1}]}
        """)
    spec = load_spec(str(spec_path))
    assert (spec.features, spec.target) == ((*DATE_PARTS, "volume"), "next_close")
    assert (spec.hidden_sizes, spec.epochs, spec.learning_rate, spec.file_name) == (
        (4,),
        2,
        0.001,
        "small.yaml",
    )


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"input_features": [{"name": "sentiment"}]}, "inputs must be among"),
        ({"input_features": []}, "there must be inputs"),
        ({"output_features": [{"name": "volume"}]}, "the target must be"),
        ({"output_features": [{"name": "close_px"}]}, "give away"),
        (
            {"preprocessing": {"split": {"probabilities": [0.7, 0.2, 0.2]}}},
            "add up to 1",
        ),
        ({"training": {"epochs": 0}}, "positive whole numbers"),
        ({"training": {"optimizer": {"type": "sgd"}}}, "adam"),
        ({"model": {"type": "x", "layers": [{"fc_size": 4, "dropout": 1}]}}, "dropout"),
        ({"model": {}}, "type"),
    ],
)
def test_invalid_spec_raises_descriptive_error(change, complaint):
    with pytest.raises(ValueError, match=f"broken.json.*{complaint}"):
        parse_spec(
            json.loads(load_spec("next_close_network").as_json) | change, "broken.json"
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    spec = replace(
        load_spec("next_close_network"),
        hidden_sizes=(5, 4),
        dropouts=(0.0, 0.0),
        penalty=0.1,
    )
    layers = [
        (rng.normal(size=shape), rng.normal(size=shape[0]))
        for shape in [(5, 3), (4, 5), (1, 4)]
    ]
    gradients = [
        (np.zeros_like(weights), np.zeros_like(biases)) for weights, biases in layers
    ]
    inputs = rng.normal(size=(7, 3))
    targets = rng.normal(size=7)
    backpropagate(layers, gradients, inputs, targets, spec, rng)

    def compute_loss() -> float:
        squared_weights = sum(np.sum(weights**2) for weights, _ in layers)
        return (
            np.mean((forward(layers, inputs) - targets) ** 2)
            + spec.penalty * squared_weights
        )

    for parameters, gradient in zip(sum(layers, ()), sum(gradients, ())):
        for index in np.ndindex(parameters.shape):
            parameters[index] += 1e-6
            loss_plus = compute_loss()
            parameters[index] -= 2e-6
            loss_minus = compute_loss()
            parameters[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-5
            )


def test_score_bars_matches_score_histories(spark, awkward_dir):
    models_df = deployed(read_models(spark, awkward_dir))
    latest_features_df = build_latest_vendor_features(
        *read_vendor_feeds(spark, awkward_dir)
    )
    history_scores_df = score_histories(models_df, latest_features_df, ["bar_date"])
    assert_same_rows(
        score_bars(models_df, latest_features_df).select(*history_scores_df.columns),
        history_scores_df,
    )


def test_model_store_upserts_by_name_and_raises_on_unknown_name(spark, out):
    store = ModelStore(spark, out).save(
        make_table_df(
            spark,
            "saved_models",
            [
                close_plus_bias_model("m", "A", 1.0),
                close_plus_bias_model("n", "A", 2.0),
            ],
        )
    )
    store.save(
        make_table_df(spark, "saved_models", [close_plus_bias_model("m", "A", 3.0)])
    )
    reopened_store = ModelStore(spark, out)
    assert [reopened_store.load(name)["layers"][0]["biases"] for name in "mn"] == [
        [3.0],
        [2.0],
    ]
    with pytest.raises(LookupError, match="no model named 'M'"):
        reopened_store.load("M")


def test_serving_loads_named_models_from_store_and_writes_their_inputs(
    spark, tmp_path, out
):
    data_dir = write_landed_tables(
        tmp_path / "data", vendor_bars=vendor_fetch_rows("A", [10.0, 20.0])
    )
    store_dir = str(tmp_path / "store")
    models = [
        close_plus_bias_model("good", "A"),
        close_plus_bias_model("broken", "A", layers=None),
        close_plus_bias_model("other", "A"),
    ]
    ModelStore(spark, store_dir).save(make_table_df(spark, "saved_models", models))

    served_df = serving.serve_latest_predictions(
        spark, data_dir, out, store_dir, ("good", "broken")
    )
    assert values(served_df, "model_name", "status", "prediction") == [
        ("broken", "bad_model", None),
        ("good", "scored", 21.0),
    ]
    assert (
        values(stored(spark, out, "served_predictions"), "volume", "rsi")
        == [(1000.0, 0.0)] * 2
    )
    with pytest.raises(LookupError, match="no model named 'absent'"):
        serving.serve_latest_predictions(
            spark, data_dir, out, store_dir, ("good", "absent")
        )

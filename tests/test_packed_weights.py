"""Packed weights round-trip bit for bit, and experiments keep storage size and shuffle volume low."""

import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from closebell.learning.examples import SEED
from closebell.learning.per_stock import fit_series
from closebell.learning.spec import load_spec
from closebell.learning.store import ModelStore, catalog
from closebell.plans import training
from closebell.sources.commits import list_live_commits
from closebell.sources.folders import get_folder_size
from closebell.sources.packed_weights import pack_weights, unpack_weights
from closebell.sources.tables import COMMITS_PER_MERGE, Table
from tests.reads import count_bytes_shuffled
from tests.rows import (
    close_plus_bias_model,
    vendor_fetch_rows,
    make_table_df,
    write_landed_tables,
    stored,
    values,
)

SINE_CLOSES = [20 + 5 * math.sin(i / 4) for i in range(2_000)]
FLOAT32_VALUES = st.floats(width=32, allow_nan=False, allow_infinity=False)
MATRICES = arrays(
    np.float32,
    array_shapes(min_dims=2, max_dims=2, max_side=9),
    elements=FLOAT32_VALUES,
)
FLOAT32_MAX = np.finfo(np.float32).max


@settings(deadline=None, database=None)
@given(st.lists(MATRICES, max_size=3), st.integers(0, 2**63 - 1))
@example(
    [
        np.float32([[0.0, -0.0, 1e-45, -1e-45]]),
        np.float32([[FLOAT32_MAX], [-FLOAT32_MAX], [1.0]]),
    ],
    0,
)
def test_finite_float32_weights_round_trip_exactly_for_any_seed(matrices, seed):
    unpacked = unpack_weights(pack_weights(matrices, (seed, 5)))
    assert [(arr.shape, arr.tobytes()) for arr in unpacked] == [
        (arr.shape, arr.tobytes()) for arr in matrices
    ]


@pytest.mark.parametrize("weight", [0.1, math.inf, math.nan])
def test_pack_rejects_weights_not_representable_as_finite_float32(weight):
    with pytest.raises(ValueError, match="single-precision"):
        pack_weights([np.array([[weight]])], (1, 2))


def test_unpack_rejects_corrupted_weights():
    packed = bytearray(pack_weights([np.ones((4, 4), np.float32)], (1, 2)))
    packed[-5] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        unpack_weights(bytes(packed))


def test_stored_network_stays_exact_and_under_three_bytes_per_parameter_after_compaction(
    spark, tmp_path, out
):
    path = f"{out}/models"
    Table(spark, path).overwrite(
        make_table_df(spark, "saved_models", [close_plus_bias_model("landed", "B")])
    )
    training.training_job(
        spark,
        write_landed_tables(
            tmp_path / "data",
            vendor_bars=vendor_fetch_rows("A", SINE_CLOSES[:60], first=-60),
        ),
        out,
        buckets=1,
    )
    examples_df = stored(spark, out, "training_examples")
    expected_layers = values(
        fit_series(examples_df, load_spec("next_close_network"), SEED), "layers"
    )

    def assert_lossless_and_within_size_limit() -> None:
        network_df = ModelStore(spark, path).read().filter("symbol = 'A'")
        assert values(network_df, "layers") == expected_layers
        (num_parameters,) = values(catalog(network_df), "n_parameters")
        assert (
            max(
                get_folder_size(spark, commit)
                for commit in list_live_commits(spark, path)
            )
            < 3 * num_parameters
        )

    assert_lossless_and_within_size_limit()
    store = ModelStore(spark, path)
    training_commit = list_live_commits(spark, path)[-1]
    store.update(store.read().selectExpr("model_name", "true as serving"), "serving")
    for bias in range(COMMITS_PER_MERGE):
        store.save(
            make_table_df(
                spark, "saved_models", [close_plus_bias_model("landed", "B", bias)]
            )
        )
    assert training_commit not in list_live_commits(spark, path)
    assert_lossless_and_within_size_limit()
    assert values(store.read(), "serving") == [True, True]
    assert store.load("landed")["layers"] == [
        {"weights": [[1.0]], "biases": [COMMITS_PER_MERGE - 1]}
    ]


def test_additional_seed_does_not_reshuffle_examples(spark, tmp_path, out):
    bars = [
        bar
        for n in range(1, 9)
        for bar in vendor_fetch_rows(
            f"S{n}", [n * close for close in SINE_CLOSES], first=-len(SINE_CLOSES)
        )
    ]
    data_dir = write_landed_tables(tmp_path / "data", vendor_bars=bars)

    def measure_shuffle_bytes(*seeds: int) -> int:
        def run_experiment() -> None:
            training.train_and_track_runs(
                spark, data_dir, f"{out}/{len(seeds)}", "next_close_linear", seeds=seeds
            )

        return count_bytes_shuffled(
            spark, tmp_path / f"events-{len(seeds)}", run_experiment
        )

    assert measure_shuffle_bytes(1, 2) - measure_shuffle_bytes(1) < 4 * len(bars)

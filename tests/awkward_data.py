"""Small edge-case datasets for all twelve tables. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from closebell.sources.schemas import BAR_FEATURES, BAR_VALUES, INDICATORS, PRICES
from tests.rows import (
    broker_bar,
    close_plus_bias_model,
    day,
    vendor_fetch_rows,
    make_timestamp,
    log_entry,
    response,
    vendor_bar,
)

EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5, 99999.0)
INVALID_DATES = (
    None,
    "",
    " 2024-01-02",
    "2024-01-02\n",
    "2024-1-2",
    "2024-01-2 ",
    "2023-02-29",
    "0000-01-01",
    "02.01.2024",
    "2024-01-02T00:00",
    "２０２４-01-02",
)
LONG_HISTORY_SYMBOLS = ("A", "a", "BRK/B", "Ä%=x", "Z Z", "007")
TEAMS = ("red", "RED", "Blue", "grün")


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "symbol_directory": [
            {"symbol": symbol, "company": company}
            for symbol, company in [
                ("A", "Alpha"),
                ("a", "Söhne & Co"),
                ("BRK/B", "B_Holding"),
                ("FLAT", "A"),
            ]
        ],
        "vendor_bars": _vendor_bars(rng),
        "vendor_indicators": _vendor_indicators(rng),
        "broker_bars": _broker_bars(rng),
        "prediction_log": _prediction_log(rng),
        "model_responses": _model_responses(rng),
        "saved_models": _saved_models(rng),
        "broker_accounts": _accounts(rng),
        "broker_positions": _positions(rng),
        "training_runs": _training_runs(rng),
        "csv_files": _csv_files(),
        "snapshot_files": _snapshot_files(rng),
    }
    for name in ("vendor_bars", "vendor_indicators", "broker_bars"):
        tables[name] += rng.choices(tables[name], k=60)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _maybe_corrupt(
    rng: random.Random, value: float, corruption_rate: float = 0.04
) -> float | None:
    return rng.choice(EDGE_CASE_NUMBERS) if rng.random() < corruption_rate else value


def _prices(rng: random.Random, offset: int, corruption_rate: float = 0.04) -> dict:
    return {
        name: _maybe_corrupt(
            rng, round(50 + offset / 5 + rng.uniform(-2, 2), 1), corruption_rate
        )
        for name in PRICES
    }


def _vendor_bars(rng: random.Random) -> list[dict]:
    rows = []
    for symbol in LONG_HISTORY_SYMBOLS:
        for fetch_day, last_day in [(40, 38), (41, 38), (70, 68)][: rng.randint(1, 3)]:
            days = [offset for offset in range(-70, last_day) if rng.random() < 0.8]
            rows += [
                vendor_bar(
                    symbol,
                    n,
                    fetched=fetch_day,
                    volume=_maybe_corrupt(rng, n + 99.9),
                    **_prices(rng, n),
                )
                for n in days
            ]
            rows.append(
                vendor_bar(
                    symbol, last_day, fetched=fetch_day, **_prices(rng, last_day, 0)
                )
            )
    rows += [
        vendor_bar(symbol, 0, fetched=40, day_text=text)
        for text in INVALID_DATES
        for symbol in ("A", "UNDATED")
    ]
    rows += [
        vendor_bar("AGES", 0, day_text=text)
        for text in ("0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31")
    ]
    rows += [
        vendor_bar("HUGE", n, volume=v)
        for n, v in enumerate([1e19, -1e19, 2.0**63, -(2.0**63), 9e18, -7.9])
    ]
    rows += (
        vendor_fetch_rows("FLAT", [0.1 + 5] * 50, first=-45)
        + vendor_fetch_rows("ONE", [1.0])
        + vendor_fetch_rows("EDGE", [0.0, 5000.0])
    )
    rows += (
        vendor_fetch_rows("HIGH", [10.0, 5000.01])
        + vendor_fetch_rows("NAN", [10.0, math.nan])
        + vendor_fetch_rows("", [2.0, 3.0], first=-1)
    )
    rows += (
        vendor_fetch_rows("STALE", [9.0, 8.0, 7.0], 10)
        + vendor_fetch_rows("STALE", [9.0, None], 20)
        + vendor_fetch_rows("STALE", [9.0, math.inf], 30)
    )
    return (
        rows
        + vendor_fetch_rows("SHRUNK", [9.0, 8.0, 7.0], 10)
        + vendor_fetch_rows("SHRUNK", [6.0], 90)
    )


def _vendor_indicators(rng: random.Random) -> list[dict]:
    date_strings = [
        *(day(offset).isoformat() for offset in range(-60, 72)),
        *INVALID_DATES,
    ]
    return [
        {
            "symbol": symbol,
            "series_name": series,
            "day_text": text,
            "reading": _maybe_corrupt(rng, round(rng.uniform(30, 70), 2)),
            "fetched_at": make_timestamp(fetch_day),
        }
        for symbol in (*LONG_HISTORY_SYMBOLS[:4], "NO_BARS")
        for series in rng.sample(["RSI", "SMA", "EMA", "DEMA", "rsi"], 4)
        for fetch_day in (40, 70)
        for text in date_strings
        if rng.random() < 0.6
    ]


# Closing prices of traded symbols. Their predictions below cover ties, exact thresholds and float errors in sizing.
_TRADED_PRICES = {
    "T1": 200.0,
    "T2": 200.0,
    "T3": 0.1,
    "T4": 200.0,
    "T5": 19.99,
    "t1": 100.0,
    "UNKNOWN": 50.0,
    "T6": 0.0,
}


def _broker_bars(rng: random.Random) -> list[dict]:
    rows = []
    for symbol in LONG_HISTORY_SYMBOLS[1:]:
        for offset in range(-60, 75):
            for hour, delay, probability in [
                (5, 0, 0.85),
                (5, 3, 0.1),
                (4, 1, 0.05),
                (23, 2, 0.03),
            ]:
                if rng.random() < probability:
                    timestamps = {
                        "bar_ts": make_timestamp(offset, hour),
                        "received_at": make_timestamp(offset + delay, 23),
                    }
                    volume = rng.choice([None, 2**62 + 1, *range(20)])
                    rows.append(
                        broker_bar(
                            symbol,
                            offset,
                            volume=volume,
                            **timestamps,
                            **_prices(rng, offset, 0.02),
                        )
                    )
    rows += [broker_bar("FLAT", offset, 5.1) for offset in range(-40, 40)]
    rows += [
        broker_bar("GAPS", offset)
        for offset in (-22000, -3003, -2003, -2002, -366, -365, 228, 229, 1001)
    ]
    rows += [
        broker_bar("DRIED_UP", offset, close)
        for offset, close in enumerate([7.0, *[None] * 4, math.nan])
    ]
    rows += [
        broker_bar("FALLBACK", offset, close)
        for offset, close in enumerate([6.0, 7.0, *[math.inf] * 4])
    ]
    return rows + [
        broker_bar(symbol, 0, close) for symbol, close in _TRADED_PRICES.items()
    ]


def _prediction_log(rng: random.Random) -> list[dict]:
    actions = ["buy", "sell", "hold"] * 3 + ["BUY", " sell", "kaufen", "", None]
    rows = []
    for team in TEAMS:
        for symbol in (*LONG_HISTORY_SYMBOLS[:3], "UNKNOWN", "FLAT"):
            for model in (f"{team} {symbol} 1", "classes"):
                for offset in rng.choices(
                    range(30, 72), k=rng.choice([1, 2, 3, 5, 25, 70])
                ):
                    features = {
                        name: _maybe_corrupt(
                            rng, float(rng.randint(1, 4 + offset // 5)), 0.1
                        )
                        for name in (*BAR_VALUES, *INDICATORS)
                    }
                    if symbol == "FLAT":
                        features = dict.fromkeys(PRICES, 0.1)
                    model_output = {
                        "prediction": _maybe_corrupt(rng, rng.randint(1, 90) / 10, 0.1)
                    }
                    if model == "classes":
                        model_output = {"predicted_action": rng.choice(actions)}
                    rows.append(
                        log_entry(0, offset, team=team, symbol=symbol, model_name=model)
                        | features
                        | model_output
                    )
    for team in (*TEAMS, "gold", "pink", "teal"):
        for symbol, close in (
            _TRADED_PRICES | {"DRIED_UP": 7.0, "FALLBACK": 7.0}
        ).items():
            prediction = _maybe_corrupt(
                rng, close * rng.choice([199, 200, 201, 201, 190, 240]) / 200, 0.1
            )
            rows.append(
                log_entry(
                    0,
                    rng.randint(-1, 6),
                    None,
                    prediction,
                    team=team,
                    symbol=symbol,
                    predicted_action=rng.choice(actions),
                )
            )
    rng.shuffle(rows)
    return [row | {"entry_id": entry_id} for entry_id, row in enumerate(rows, -5)]


def _model_responses(rng: random.Random) -> list[dict]:
    predictions = [
        "1.5",
        "-2",
        "1e3",
        "1e999",
        "12345678901234567890123",
        '"buy"',
        '"12"',
        '""',
        "null",
        "true",
        "[1]",
        "{}",
    ]
    bodies = [
        *(f'{{"Schluss_predictions": {prediction}}}' for prediction in predictions),
        '\n {"Schluss_predictions": 2.5, "Schluss": 7}\n',
        '{"Schluss_predictions": "k\\u00e4ufen", "Schluss": "7"}',
        '{"Schluss": 8.5}',
        '{"schluss_predictions": 1}',
        '{"inner": {"Schluss_predictions": 1}}',
        '[{"Schluss_predictions": 1}]',
        '{"Schluss_predictions": 1} and more',
        '{"Schluss_predictions": 1}, {}',
        '{"Schluss_predictions": 1',
        "{'Schluss_predictions': 1}",
        "<html></html>",
        "{}",
        "null",
        "4",
        "",
        None,
    ]
    return [
        response(
            response_id,
            rng.choice([31, 60, 80, 81]),
            body,
            team=rng.choice(TEAMS),
            received_at=make_timestamp(rng.randint(0, 9)),
        )
        | {
            "symbol": rng.choice(["A", "UNKNOWN", "NEW"]),
            "model_name": rng.choice(["classes", "fresh"]),
        }
        for response_id, body in enumerate(bodies * 8, -3)
    ]


def _saved_models(rng: random.Random) -> list[dict]:
    def make_network(*layer_sizes: int) -> dict:
        scaling_params = [
            (name, rng.uniform(0, 50), rng.choice([0.0, -2.0, 7.5]))
            for name in rng.choices(BAR_FEATURES, k=layer_sizes[0])
        ]
        layers = [
            (
                [
                    [rng.uniform(-1, 1) for _ in range(input_dim)]
                    for _ in range(output_dim)
                ],
                [rng.uniform(-1, 1) for _ in range(output_dim)],
            )
            for input_dim, output_dim in pairwise(layer_sizes)
        ]
        return {"inputs": scaling_params, "layers": layers}

    rows = [
        close_plus_bias_model(
            f"{team} {symbol} {depth}",
            symbol,
            team=team,
            serving=rng.random() < 0.8,
            **make_network(*layer_sizes),
        )
        | {"trained_at": make_timestamp(rng.randint(0, 2))}
        for team in TEAMS[:3]
        for symbol in (
            *LONG_HISTORY_SYMBOLS[:3],
            "FLAT",
            "HIGH",
            "STALE",
            "AGES",
            "NO_BARS",
        )
        for depth, layer_sizes in [(1, (6, 1)), (3, (4, 5, 3, 1))]
    ]
    rows += [close_plus_bias_model(f"crowd {n}", "A", float(n)) for n in range(70)]
    invalid_inputs = [
        None,
        [],
        [None],
        [("year", 0.0, 1.0)],
        [(None, 0.0, 1.0)],
        [("rsi", None, 1.0)],
        [("rsi", 0.0, math.inf)],
    ]
    invalid_layers = [
        None,
        [],
        [None],
        [([], [])],
        [([[]], [0.0])],
        [([None], [0.0])],
        [(None, [0.0])],
        [([[1.0]], None)],
        [([[None]], [0.0])],
        [([[math.nan]], [0.0])],
        [([[1.0]], [-math.inf])],
        [([[1.0, 1.0]], [0.0])],
        [([[1.0]], [0.0, 0.0])],
        [([[1.0], [1.0]], [0.0, 0.0])],
        [([[1.0], [1.0]], [0.0, 0.0]), ([[1.0]], [0.0])],
    ]
    rows += [
        close_plus_bias_model(f"Bad inputs {n}", "A", inputs=inputs)
        for n, inputs in enumerate(invalid_inputs)
    ]
    return rows + [
        close_plus_bias_model(f"Bad layers {n}", "A", layers=layers)
        for n, layers in enumerate(invalid_layers)
    ]


def _accounts(rng: random.Random) -> list[dict]:
    return [
        {
            "account_id": account_id,
            "team": rng.choice([*TEAMS, "GRÜN", "gold", "pink", "teal", "idle"]),
            "prediction_type": rng.choice(
                ["regression", "classification"] * 4 + ["Regression", "", None]
            ),
            "cash": _maybe_corrupt(
                rng,
                rng.choice(
                    [0.3, 0.2999996, 199.999999, 200.0, 1000.0, 59.97, -150.0, 3e9]
                ),
                0.15,
            ),
            **{
                name: _maybe_corrupt(rng, rng.uniform(0, 9), 0.3)
                for name in ("buying_power", "equity", "last_equity")
            },
        }
        for account_id in range(-2, 200)
    ]


def _positions(rng: random.Random) -> list[dict]:
    quantities = [1.0, 3.0, 0.333333, 2.0000004, 4e-7, 0.0, -2.0, math.nan, math.inf]
    return [
        {"account_id": account_id, "symbol": symbol, "qty": rng.choice(quantities)}
        for account_id in range(210)
        for symbol in rng.sample(
            [
                *_TRADED_PRICES,
                *LONG_HISTORY_SYMBOLS[:3],
                "DRIED_UP",
                "FALLBACK",
                "FLAT",
            ],
            rng.choice([0, 1, 4, 12]),
        )
    ]


def _training_runs(rng: random.Random) -> list[dict]:
    configs = [
        None,
        "",
        '{"model": {"type": "né t"}}',
        '{"model": {"type": 3}}',
        '{"model": "x"}',
        '{"model": {"type": "a"}',
    ]

    def make_history_entry() -> tuple | None:
        phase = rng.choice(
            ["training", "validation", "validation", "test", "other", None]
        )
        losses = rng.choice(
            [
                None,
                *(
                    [_maybe_corrupt(rng, rng.randint(1, 3) / 2, 0.2) for _ in range(n)]
                    for n in (0, 2, 4, 4)
                ),
            ]
        )
        names = rng.choice(["combined"] * 3 + ["Schluss", None]), rng.choice(
            ["loss"] * 3 + ["mae", None]
        )
        return (phase, *names, losses) if rng.random() < 0.95 else None

    start_times = [
        datetime(2024, 3, 10, 2, 30, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 58, 500000, UTC),
    ]
    return [
        {
            "upload_id": upload_id,
            "run_id": f"run {rng.randint(0, 70)}",
            "team": rng.choice([*TEAMS, None]),
            "company": rng.choice(["Alpha", "Söhne & 100%"]),
            "config_file": rng.choice(["spec.yaml", None]),
            "config_json": rng.choice(configs),
            "run_status": rng.choice(["FINISHED"] * 4 + ["finished", "FAILED", None]),
            "started_at": rng.choice(start_times),
            "uploaded_at": make_timestamp(rng.randint(0, 9)),
            "artifact_uri": rng.choice(["/somewhere", None]),
            "history": rng.choice(
                [
                    None,
                    *(
                        [make_history_entry() for _ in range(n)]
                        for n in (0, 12, 12, 12)
                    ),
                ]
            ),
        }
        for upload_id in range(120)
    ]


def _csv_files() -> list[dict]:
    raw_numbers = [
        "1.5",
        "+2.",
        "-.5e+2",
        "1E3",
        "1e999",
        "NaN",
        "Infinity",
        " 1",
        "1d",
        "0x10",
        "١",
        ".",
        "n/a",
        "",
    ]
    header = "Datum,Schluss,Schluss_predictions"
    predictions_csv = "\n".join(
        [
            header,
            *(f"{day(n % 9)},{text},{text}" for n, text in enumerate(raw_numbers)),
            "bad,1,verkaufen",
            "1,2",
            header,
            "",
        ]
    )
    features_csv = "\r\n".join(
        [
            "Status,Schluss,Datum,Schluss,Schlusskurs nächster Tag,Empfehlung,Schlusskurs naechster Tag"
        ]
        + [
            f"gestiegen,{text},{day(n)},9,1,verkaufen,{text}"
            for n, text in enumerate(raw_numbers)
        ]
        + [
            "",
            "gefallen,1,2024-1-2,,,kaufen,",
            "Gefallen,1,,,,buy,",
            "Gefallen,1,,,,buy,",
            "short",
            ",,,,,,,long",
        ]
    )
    unclosed_quote_csv = (
        'Schluss_predictions,Datum\nkaufen,2024-01-01\n" x\\,2024-01-01'
    )
    bodies = {
        **{
            f"data/data_{name}.csv": features_csv
            for name in ("Alpha", "A", "a", "alpha", "B_Holding", "")
        },
        "data/data_FLAT.csv": "Datum\n2024-01-01\n\nDatum\n2024-01-02",
        "data/data_Empty.csv": "",
        "data/data_Alpha.csv.bak": features_csv,
        "old/data/data_Alpha.csv": features_csv,
        "predictions/Predictions_Alpha_m_1_Red.csv": predictions_csv,
        "predictions/archive/deep/Predictions_Alpha_m_red.csv": f"{header}\r\n2024-01-01,1,2.5\r\n",
        "predictions/Predictions_Söhne & Co_m_GRÜN.csv": unclosed_quote_csv,
        "predictions/Predictions_B_Holding_m_blue.csv": "Schluss_predictions\n1\n\n",
        "predictions/Predictions_Alpha_blank_blue.csv": f"{header}\n2024-01-01,1,",
        "predictions/Predictions_Alpha_no_column_blue.csv": "Datum,Schluss\n2024-01-01,1",
        "predictions/Predictions_Alpha_header_only_blue.csv": header,
        "predictions/Predictions_Alpha_empty_blue.csv": "",
        "predictions/new/Predictions_A_m_red.csv": f"{header}\n2024-01-02,1,0\n2024-01-01,1,9999",
        "predictions/new/Predictions_A_m_grün.csv": f"{header}\n2024-01-01,1,kaufen",
        **{
            f"predictions/{name}": predictions_csv
            for name in (
                "Predictions_red.csv",
                "Predictions_Alpha_red.csv",
                "Predictions_Alpha.csv",
                "Predictions_.csv",
                "Predictions_Alpha__nobody.csv",
                "predictions_Alpha_m_red.csv",
                "Predictions_Alpha_m_BLUE.CSV",
                "blueprint.txt",
            )
        },
        "Predictions_Alpha_m_red.csv": predictions_csv,
    }
    return [{"object_key": key, "body": body} for key, body in bodies.items()]


def _snapshot_files(rng: random.Random) -> list[dict]:
    paths = [
        "top",
        "a",
        "a/b",
        "a/b/c d/ü.txt",
        "a//twice",
        "/rooted",
        "trailing/",
        "A/b",
        "",
    ]
    return [
        {
            "workspace": workspace,
            "snapshot_at": make_timestamp(0) + timedelta(microseconds=snapshot_index),
            "file_path": path,
            "file_bytes": rng.choice([b"", b"\x00\xff", b"same", b"same"]),
        }
        for workspace, num_snapshots in [("one", 1), ("many", 7), ("Many", 3)]
        for snapshot_index in range(num_snapshots)
        for path in rng.sample(paths, rng.randint(1, len(paths)))
    ]

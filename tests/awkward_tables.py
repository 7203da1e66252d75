"""Seeded generators for schema-valid edge-case input tables. All data, including malformed payloads, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LAST_DAY = date(2025, 6, 30)
CURRENCIES = [
    ("AAA", "BBB"),
    ("aaa", "bbb"),
    ("A_A", "BBB"),
    ("A", "A_BBB"),
    (" Ä/€", "B=B%"),
    ("", ""),
    ("𝔸", "ﬀ"),
]
PAIRS = [
    *dict.fromkeys("_".join(names) for names in CURRENCIES),
    "PLAIN",
    "",
    "FLAT_X",
    "WEEKLY_X",
    "LONE_X",
    "NAN_X",
]
SYMBOLS = ["ABC", "abc", "A.B-C:D", " É ", ""]
PRICE_FIELDS = ["1. open", "2. high", "3. low", "4. close"]
INVALID_NUMBERS = [None, math.nan, 0.0, -1.0]
INVALID_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    '{"Note": "später ⚠", "Note": 1, "é": 2, "Z": 3}',
    "<html>",
]


def write(output_dir: Path, seed: int = 0) -> None:
    """Generate all input tables and write them to ``output_dir`` as Parquet."""
    for name, generate_rows in _BUILDERS.items():
        chance = random.Random(f"{seed}{name}")
        rows = list(generate_rows(chance))
        if name not in ("daily_closes", "model_versions", "stored_forecasts"):
            rows += chance.sample(rows, len(rows) // 5)
        chance.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        schema = pa.schema(
            [
                field.with_type(_NARROW_TYPES.get(field.name, field.type))
                for field in table.schema
            ]
        )
        pq.write_table(table.cast(schema), output_dir / f"{name}.parquet")


def _inject_edge_case(
    chance: random.Random, value, edge_cases: list, rate: float = 0.05
):
    return chance.choice(edge_cases) if chance.random() < rate else value


def _random_timestamp(chance: random.Random, days: int) -> datetime:
    """Draw a timestamp from a small set so that ties are common. Some fall one microsecond before midnight."""
    start = datetime(2025, 7, 1) - timedelta(days=chance.randrange(days))
    return start + chance.choice(
        [timedelta(0), timedelta(hours=9, microseconds=250), timedelta(microseconds=-1)]
    )


def _random_prices(chance: random.Random, edge_cases: list) -> dict:
    price_choices = {
        "open": [1.0, 1.5],
        "high": [2.0, 2.5, 2.5, 0.75],
        "low": [0.5, 0.75, 0.8],
        "close": [1.0, 1.25, 1.75, 3.0],
    }
    return {
        name: _inject_edge_case(chance, chance.choice(values), edge_cases, 0.03)
        for name, values in price_choices.items()
    }


def _random_response(
    chance: random.Random,
    index: int,
    series_key: str,
    bar_keys: list[str],
    fields: list[str],
) -> dict:
    def random_bar_json() -> str:
        edge_cases = [
            None,
            "",
            " 1.5 ",
            "1,5",
            "n/a",
            2.25,
            7,
            "1e-2",
            "NaN",
            "12.0",
            "1.5d",
            True,
            {"a": 1},
            [1],
        ]
        included_fields = (field for field in fields if chance.random() < 0.95)
        values = {
            field: _inject_edge_case(
                chance, str(chance.randrange(1, 99)), edge_cases, 0.3
            )
            for field in included_fields
        }
        return json.dumps(
            _inject_edge_case(chance, values, [None, "gone", [], {}, 3]),
            indent=chance.choice([None, 2]),
        )

    series = (
        "{"
        + ", ".join(
            f"{json.dumps(chance.choice(bar_keys))}: {random_bar_json()}"
            for _ in range(12)
        )
        + "}"
    )
    series = _inject_edge_case(
        chance, series, ["{}", "{ }", "null", "[1]", '"soon"', json.dumps(series)], 0.2
    )
    payload_key = _inject_edge_case(
        chance, series_key, [series_key.lower(), f"{series_key} "], 0.1
    )
    body = f' {{"Meta Data": {{"{series_key}": "→"}}, "count": 3,\n"{payload_key}": {series}, "tail": [null]}}\n'
    malformed_bodies = [
        body[:-9],
        body + "x",
        body + "]",
        body + body,
        f"{body},{body}",
        f"[{body}]",
        body.replace('"', "'"),
    ]
    return {
        "payload_id": index * 7919 % 1009,
        "fetched_at": _random_timestamp(chance, 6),
        "http_status": _inject_edge_case(chance, 200, [None, 399, 400, 500], 0.15),
        "payload": _inject_edge_case(
            chance, body, INVALID_BODIES + malformed_bodies, 0.35
        ),
    }


def _generate_daily_payloads(chance: random.Random):
    bar_keys = [str(LAST_DAY - timedelta(days=days_ago)) for days_ago in range(20)] + [
        "",
        "pending",
    ]
    for index in range(150):
        base, quote = chance.choice([*CURRENCIES, ("NEW", "BBB")])
        response = _random_response(
            chance, index, "Time Series FX (Daily)", bar_keys, PRICE_FIELDS
        )
        yield {"from_symbol": base, "to_symbol": quote, **response}


def _generate_intraday_payloads(chance: random.Random):
    bar_keys = [
        f"2025-0{month}-27 10:{minute:02d}:00"
        for month in (5, 6)
        for minute in range(0, 60, 5)
    ] + ["", "n/a"]
    fields = [*PRICE_FIELDS, "5. volume"]
    for index in range(100):
        interval = chance.choice(["15min", "15min", "5min", "%s"])
        response = _random_response(
            chance, index, f"Time Series ({interval})", bar_keys, fields
        )
        yield {
            "symbol": chance.choice([*SYMBOLS[1:], "NEW"]),
            "bar_interval": interval,
            **response,
        }


def _generate_raw_daily(chance: random.Random):
    ingest_dates = [
        "",
        "2025-03-31",
        "2025-04-30",
        "2025-05-01",
        "2025-06-20",
        "2025-06-21",
        "2025-06-27",
        "2025-06-30",
    ]
    for _ in range(4000):
        base, quote = chance.choice(CURRENCIES[:1] * 3 + CURRENCIES)
        day = LAST_DAY - timedelta(days=chance.randrange(chance.choice([30, 260])))
        edge_cases = [f" {day} ", f"{day} 21:55:00", f"{day}T08:00:00Z"]
        edge_cases += [f"{day:%d/%m/%Y}", "2025-02-30", "2025-6-1", "2025", ""]
        yield {
            "pair": f"{base}_{quote}",
            "date": _inject_edge_case(chance, str(day), edge_cases, 0.1),
            **_random_prices(chance, INVALID_NUMBERS),
            "from_symbol": base,
            "to_symbol": quote,
            "frequency": _inject_edge_case(chance, "daily", ["weekly"]),
            "ingest_date": chance.choice(ingest_dates),
            "market": _inject_edge_case(chance, "forex", ["other"]),
        }
    metadata = {
        "from_symbol": "X",
        "to_symbol": "Y",
        "frequency": "daily",
        "market": "forex",
        "ingest_date": "2025-04-30",
    }
    prices = {"open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0}
    yield {"pair": "UNDATED_X", "date": "n/a", **prices, **metadata}
    yield {"pair": "LONE_X", "date": "2025-04-01", **prices, **metadata}
    for day in ("2025-04-01", "2025-04-02", "2025-04-03"):
        yield {"pair": "GONE_X", "date": day, **prices, **metadata}
    yield {
        "pair": "GONE_X",
        "date": "2025-04-03",
        **prices,
        **metadata,
        "close": None,
        "ingest_date": "2025-06-27",
    }


def _generate_raw_intraday(chance: random.Random):
    # Generate bars 24 hours a day, spanning New York's spring DST transition and a week boundary.
    start = datetime(2025, 3, 6)
    for symbol, coverage in zip(SYMBOLS, (0.99, 0.9, 0.9, 0.3, 0.05)):
        for index in range(7 * 96):
            time = start + timedelta(
                minutes=15 * index, seconds=_inject_edge_case(chance, 0, [1, -1, 59])
            )
            edge_cases = [
                "",
                f" {time}",
                time.isoformat(),
                str(time.date()),
                f"{time.date()} 24:00:00",
                f"{time}.5",
            ]
            for _ in range(chance.choice([1, 1, 2, 3]) * (chance.random() < coverage)):
                yield {
                    "symbol": symbol,
                    "timestamp": _inject_edge_case(chance, str(time), edge_cases, 0.02),
                    **_random_prices(chance, [*INVALID_NUMBERS, math.inf]),
                    "volume": chance.choice(
                        [None, 0] if symbol == "" else [None, 0, 100, 100, -5, 2**33]
                    ),
                }


def _generate_daily_closes(chance: random.Random):
    market_returns = [chance.gauss(0, 0.01) for _ in range(2300)]
    for pair, days in zip(
        PAIRS, (2200, 420, 300, 230, 200, 60, 45, 12, 260, 400, 1, 5)
    ):
        price = chance.choice([0.01, 1.2, 150.0])
        log_return = 0.0
        stale_days = chance.choice([0, 0, 3, 20])
        for days_ago in range(days + stale_days - 1, stale_days - 1, -1):
            day = LAST_DAY - timedelta(days=days_ago)
            log_return = (
                market_returns[days_ago] + chance.gauss(0, 0.001)
                if days >= 230
                else 0.6 * log_return + chance.gauss(0, 0.01)
            )
            price *= 1.0 if pair == "FLAT_X" else math.exp(log_return)
            is_closed = day.weekday() > (
                0 if pair == "WEEKLY_X" else 4 if days > 400 else 6
            )
            if days == 1 or not (is_closed or chance.random() < 0.01):
                edge_cases = [math.nan, math.inf, 0.0, -2.0] + [price * 10] * (
                    days_ago > 200 and pair != "FLAT_X"
                )
                close = (
                    math.nan
                    if pair == "NAN_X"
                    else _inject_edge_case(chance, price, edge_cases, 0.01)
                )
                yield {"pair": pair, "date": day, "close": close}


def _generate_model_versions(chance: random.Random):
    for pair in [*PAIRS[:6], *PAIRS[7:], *(f"MODEL{i}_X" for i in range(30))]:
        for version in chance.sample(
            [1, 2, 3, 9, 10, 70_000, 2**40], chance.randrange(1, 5)
        ):
            rate, edge_cases = (0.02 if pair in PAIRS else 0.1), [
                *INVALID_NUMBERS,
                1.0,
                math.inf,
            ]
            params = {
                "phi": chance.choice([0.0, 0.5, -0.8, 0.999]),
                "theta": chance.choice([0.0, -0.5, 0.95]),
                "sigma2": 1e-4,
                "next_mean": chance.gauss(0, 0.01),
                "next_var": chance.choice([1e-4, 1.5e-4, 1.5e-4, 0.5e-4]),
            }
            yield {
                "pair": pair,
                "version": version,
                "model": "SARIMA",
                "train_years": 5,
                "arima_order": [1, 0, 1],
                "seasonal_order": [0, 0, 0, 0],
                "trained_at": _random_timestamp(chance, 40),
                "train_end": LAST_DAY - timedelta(days=chance.choice([0, 14, 15, 60])),
                **{
                    name: _inject_edge_case(chance, value, edge_cases, rate)
                    for name, value in params.items()
                },
            }


def _random_model_name(chance: random.Random) -> str:
    return _inject_edge_case(
        chance, chance.choice(["NAIVE", "SARIMA"]), ["naive", "OTHER"], 0.1
    )


def _generate_backtest_runs(chance: random.Random):
    for index in range(900):
        edge_cases = [None, math.nan, math.inf, -math.inf, 0.0]
        metrics = {
            name: _inject_edge_case(
                chance, chance.choice([0.1, 0.2, 0.3]), edge_cases, 0.15
            )
            for name in ("mae", "rmse", "mape")
        }
        yield {
            "backtest_id": index * 7919 % 1009 - 500,
            "model": _random_model_name(chance),
            "pair": chance.choice(
                [*PAIRS[:1] * 15, *PAIRS[:-2], *(f"MODEL{i}_X" for i in range(20))]
            ),
            "model_version": chance.choice([None, 3, 10, 70_000, 2**40]),
            "backtest_days": 180,
            "metrics": _inject_edge_case(
                chance,
                {**metrics, "observations": _inject_edge_case(chance, 100, [None])},
                [None],
            ),
            "run_timestamp": _random_timestamp(chance, 40),
        }


def _generate_model_selections(chance: random.Random):
    for index in range(400):
        yield {
            "selection_id": index * 7919 % 1009,
            "pair": chance.choice([*PAIRS[:1] * 6, *PAIRS]),
            "selected_model": _random_model_name(chance),
            "metric": "mae",
            "metric_value": _inject_edge_case(chance, 0.1, [None]),
            "model_path": "models/any",
            "selected_at": _random_timestamp(chance, 120),
        }


def _generate_stored_forecasts(chance: random.Random):
    edge_cases = [None, math.nan, math.inf, 500.0]
    for pair in PAIRS[:2] + PAIRS[3:]:
        for model in ("NAIVE", "SARIMA", "OTHER"):
            for days_ago in chance.sample(range(-1, 40), 22):
                run_date = LAST_DAY - timedelta(days=days_ago)
                run_timestamp = _random_timestamp(chance, 400)
                for step in chance.sample(range(1, 15), 6):
                    mean = chance.choice([0.01, 1.0, 1.2, 150.0])
                    band = {"mean": mean, "lower": mean / 2, "upper": mean * 2}
                    yield {
                        **{
                            "model": model,
                            "pair": pair,
                            "run_date": run_date,
                            "step": step,
                            "run_timestamp": run_timestamp,
                        },
                        **{
                            name: _inject_edge_case(chance, value, edge_cases)
                            for name, value in band.items()
                        },
                    }


_BUILDERS = {
    "daily_payloads": _generate_daily_payloads,
    "intraday_payloads": _generate_intraday_payloads,
    "raw_daily": _generate_raw_daily,
    "raw_intraday": _generate_raw_intraday,
    "daily_closes": _generate_daily_closes,
    "model_versions": _generate_model_versions,
    "backtest_runs": _generate_backtest_runs,
    "model_selections": _generate_model_selections,
    "stored_forecasts": _generate_stored_forecasts,
}

_NARROW_TYPES = {
    **dict.fromkeys(("http_status", "train_years", "backtest_days"), pa.int32()),
    **dict.fromkeys(("arima_order", "seasonal_order"), pa.list_(pa.int32())),
}

"""All response bodies in these tests, including the malformed ones, are synthetic."""

import json
import os
import random
from datetime import UTC, datetime

import pytest

from barcast.errors import RejectedResponseError
from barcast.operators import payloads
from barcast.plans.ingest import ingest_daily, ingest_intraday
from barcast.sources import schemas
from barcast.sources.landing import read_payloads
from tests.support import (
    INF,
    make_daily_body,
    make_daily_response,
    collect_sorted_values,
)

SERIES_KEY = '"Time Series FX (Daily)"'
VALID_BODY = make_daily_body({"2024-01-02": 1.1})


def make_responses_df(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.DAILY_PAYLOADS)


def test_check_payloads_assigns_rejection_reasons(spark):
    cases = [
        (200, VALID_BODY, None),
        (399, f"\n {VALID_BODY}\t", None),
        (200, VALID_BODY.replace("Time Series", "Time\\u0020Series"), None),
        (200, f'{{{SERIES_KEY}: 1, {SERIES_KEY}: {{"a": 1}}}}', None),
        (400, VALID_BODY, "http"),
        (None, None, "http"),
        *(
            (200, body, "not_json_object")
            for body in (
                None,
                "",
                "[]",
                "null",
                VALID_BODY[:-1],
                f"{VALID_BODY}]",
                f"{VALID_BODY} x",
            )
        ),
        (200, VALID_BODY.replace('"', "'"), "not_json_object"),
        (200, "{}", "missing_series"),
        (200, f'{{"outer": {VALID_BODY}}}', "missing_series"),
        *(
            (200, f"{{{SERIES_KEY}: {value}}}", "empty_series")
            for value in ("{ }", "null", "[{}]", json.dumps('{"a": 1}'))
        ),
    ]
    rows = [
        make_daily_response(payload_id, body, status=status)
        for payload_id, (status, body, _) in enumerate(cases)
    ]
    checked_df = payloads.check_payloads(make_responses_df(spark, *rows))
    assert collect_sorted_values(checked_df, "payload_id", "reason") == [
        (payload_id, case[2]) for payload_id, case in enumerate(cases)
    ]


def verdict(body: str) -> tuple:
    try:
        parsed = json.loads(body)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "not_json_object", None
    if payloads.DAILY_SERIES not in parsed:
        return "missing_series", sorted(parsed)
    series = parsed[payloads.DAILY_SERIES]
    return None if series and isinstance(series, dict) else "empty_series", sorted(
        parsed
    )


def test_check_payloads_matches_strict_parser_on_fuzzed_bodies(spark):
    rng, bodies = random.Random(0), []
    tokens = [
        *'{}[]",:\\ \n\t7-.e',
        "",
        "null",
        "7,",
        "[],",
        "{},",
        '"x",',
        "/**/",
        "\x00",
        "\ufeff",
        "é",
        '"{',
    ]
    for _ in range(5000):
        body = f'{{"a": [1, "x"], {SERIES_KEY}: {{"d": {{"e": 1.5}}}}, "b": {{}}}}'
        for _ in range(rng.randrange(3)):
            offset = rng.choice([0, len(body), rng.randrange(len(body))])
            body = (
                body[:offset]
                + rng.choice(tokens)
                + body[offset + rng.choice([0, 0, 1, 15]) :]
            )
        bodies.append(body)
    checked_df = payloads.check_payloads(
        make_responses_df(
            spark, *(make_daily_response(*case) for case in enumerate(bodies))
        )
    )
    for row in checked_df.collect():
        assert (row.reason, row.found_keys) == verdict(bodies[row.payload_id]), bodies[
            row.payload_id
        ]


def test_ingest_parses_numbers_leniently_and_keeps_last_entry_per_date(spark, store):
    entries = """
        "a": {"4. close": "1"},
        "b": {"1. open": " 1.5 ", "2. high": 2.5, "3. low": "1e-2", "4. close": "1,5"},
        "c": {"1. open": null, "2. high": "Infinity", "3. low": "2f", "4. close": "0x1p3"},
        "d": "closed",
        "a": {"1. open": "7"}"""
    assert (
        ingest_daily(
            make_responses_df(
                spark, make_daily_response(1, f"{{{SERIES_KEY}: {{{entries}}}}}")
            ),
            store,
        )
        == 4
    )
    assert collect_sorted_values(
        store.read_raw_snapshots(), "date", "open", "high", "low", "close"
    ) == [
        ("a", 7.0, None, None, None),
        ("b", 1.5, 2.5, 0.01, None),
        ("c", None, INF, None, None),
        ("d", None, None, None, None),
    ]


def test_rerun_replaces_only_snapshot_for_same_pair_and_day(spark, store):
    initial_responses = [
        make_daily_response(1, make_daily_body({"2024-01-02": 1.0, "2024-01-03": 1.0})),
        make_daily_response(2, make_daily_body({"2024-01-02": 2.0}), base="CCC"),
        make_daily_response(
            3,
            make_daily_body({"2024-01-02": 3.0}),
            fetched_at=datetime(2025, 6, 30, 23, 59, 59),
        ),
    ]
    ingest_daily(make_responses_df(spark, *initial_responses), store)
    rerun_df = make_responses_df(
        spark,
        make_daily_response(4, make_daily_body({"2024-01-04": 4.0})),
        make_daily_response(5, "{}", base="CCC"),
    )
    for _ in range(2):
        assert ingest_daily(rerun_df, store) == 1
        assert collect_sorted_values(store.read_raw_snapshots(), "close") == [
            2.0,
            3.0,
            4.0,
        ]
        assert collect_sorted_values(
            store.rejected_responses.read(), "payload_id", "payload", "found_keys"
        ) == [(5, "{}", [])]
    assert collect_sorted_values(store.read_raw_snapshots(["CCC_BBB"]), "close") == [
        2.0
    ]


def test_strict_ingest_fails_before_writing(spark, store):
    responses_df = make_responses_df(
        spark,
        make_daily_response(1, VALID_BODY),
        make_daily_response(2, '{"Note": "request limit reached"}'),
    )
    with pytest.raises(RejectedResponseError, match=r"missing_series, keys \['Note'\]"):
        ingest_daily(responses_df, store, strict=True)
    assert not store.raw_daily.exists()


def test_intraday_ingest_replaces_only_matching_symbol(spark, store):
    def ingest_bars(payload_id: int, symbol: str, volumes: list) -> None:
        series = {
            f"2024-01-02 09:{30 + index}:00": {"5. volume": volume}
            for index, volume in enumerate(volumes)
        }
        row = (
            payload_id,
            symbol,
            "1min",
            datetime(2024, 1, 2),
            200,
            json.dumps({"Time Series (1min)": series}),
        )
        ingest_intraday(spark.createDataFrame([row], schemas.INTRADAY_PAYLOADS), store)

    ingest_daily(make_responses_df(spark, make_daily_response(1, VALID_BODY)), store)
    ingest_bars(1, "ABC", ["1", "2"])
    ingest_bars(2, "abc", [" 5000000000 ", 7, "12.0", 1e3, "1e3"])
    ingest_bars(3, "ABC", ["3"])
    expected = [("ABC", 3), *[("abc", None)] * 3, ("abc", 7), ("abc", 5_000_000_000)]
    assert (
        collect_sorted_values(store.raw_intraday.read(), "symbol", "volume") == expected
    )
    assert store.read_raw_snapshots().count() == 1


def test_plain_files_are_read_whole_with_request_params_from_partition_path(
    spark, tmp_path
):
    path = tmp_path / "from_symbol=007" / "to_symbol=USD" / "response.json"
    path.parent.mkdir(parents=True)
    path.write_text(json.dumps(json.loads(VALID_BODY), indent=2))
    os.utime(path, (0, datetime(2025, 7, 1, 1, 30, tzinfo=UTC).timestamp()))
    (response,) = read_payloads(spark, str(tmp_path), plain_files=True).collect()
    assert response[1:] == (
        "007",
        "USD",
        datetime(2025, 7, 1, 1, 30),
        200,
        path.read_text(),
    )

"""Edge-case tests for data cleaning expressions. The malformed strings are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.functions import json_text, nested, numbers, text, times
from marketlake.plans import cleaning
from marketlake.sources.tables import read_table
from tests.support import at, evaluate, make_df, collect_rows, iso, collect_sorted_rows

NAN, INF = float("nan"), float("inf")


def assert_expression_results(spark, expression, cases, data_type="string"):
    values = [value for value, _ in cases]
    assert list(zip(values, evaluate(spark, expression, values, data_type))) == cases


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_to_measure_returns_decimal_or_null(spark, any_ansi_mode):
    valid = {
        "12.5": "12.5",
        "0": "0",
        "+7": "7",
        ".5": "0.5",
        "5.": "5",
        "1e3": "1000",
        "66E-2": "0.66",
        "\t 1.25\n": "1.25",
        "\N{NO-BREAK SPACE}3": "3",
        "0.00000000005": "1e-10",
        "-5e-11": "-1e-10",
        "0.000000000049": "0",
        "999999999999999999.9": "999999999999999999.9",
        "0e99": "0",
        "1e-99999999999": "0",
        "0" * 60 + "1": "1",
    }
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "-inf",
        "Infinity",
        "1,5",
        "$120",
        "1e18",
        "1" + "0" * 18,
        "1e999999999",
        "1_000",
    ]
    invalid += [".", "e5", "1e", "1d", "0x10", "١٢", "1 2", "--1", "9" * 5000]
    cases = [(value, Decimal(number)) for value, number in valid.items()] + [
        (value, None) for value in invalid
    ]
    assert_expression_results(spark, numbers.to_measure, cases)


def test_from_iso_text_returns_timestamp_or_null(spark, any_ansi_mode):
    valid = [
        ("2026-03-01T10:00:00Z", at(10)),
        ("2026-03-01T10:00:00+02:00", at(8)),
        ("2026-03-01T10:00:00-0330", at(13, minutes=30)),
        ("2026-03-01 10:00:00", at(10)),
        ("2026-03-08T02:30:00", at(2, days=7, minutes=30)),
        ("2026-03-01T10:15Z", at(10, minutes=15)),
        ("2026-03-01T10", at(10)),
        ("2026-03-01", at(0)),
        ("2026-03-01T00:00:00.12Z", at(milliseconds=120)),
        ("2026-03-01T00:00:00.9999999Z", at(microseconds=999_999)),
        ("1969-12-31T23:59:59.5", datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)),
    ]
    invalid = [
        None,
        "",
        "2026",
        "2026-03",
        "1700000000",
        "01/03/2026",
        "2026-02-30",
        "2026-02-30T00:00:00Z",
        "2026-3-1",
    ]
    invalid += [
        "2026-03-01T24:00:00Z",
        "2026-03-01T10:00:60Z",
        "2026-03-01T",
        " 2026-03-01",
        "2026-03-01\n",
        "0000-01-01",
    ]
    invalid += ["2026-03-01T10:00:00 Europe/Madrid", "2026-03-01 later"]
    assert_expression_results(
        spark, times.from_iso_text, valid + [(value, None) for value in invalid]
    )


def test_from_epoch_seconds_returns_timestamp_or_null(spark, any_ansi_mode):
    rng = random.Random(1)
    valid = [
        1_700_000_000.0,
        -1.5,
        0.0000004,
        *(rng.uniform(-2e9, 4e9) for _ in range(200)),
    ]
    results = evaluate(spark, times.from_epoch_seconds, valid, "double")
    assert results == [datetime.fromtimestamp(seconds, UTC) for seconds in valid]
    invalid = [None, 0.0, -0.0, NAN, INF, -INF, 1.7e12, 253_402_300_800.0, -7e10, 1e300]
    assert set(evaluate(spark, times.from_epoch_seconds, invalid, "double")) == {None}


def test_timestamp_helpers_use_utc(spark):
    timestamps = [
        at(5, minutes=7),
        at(2, days=7, microseconds=120_000),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    df = make_df(spark, "t timestamp", [(t,) for t in timestamps]).select(
        times.to_iso_text("t"),
        times.utc_date("t"),
        times.utc_hour("t"),
        times.hour_start("t"),
        times.utc_month("t"),
    )
    assert collect_rows(df) == [
        (
            iso(t),
            t.date(),
            t.hour,
            t.replace(minute=0, second=0, microsecond=0),
            date(t.year, t.month, 1),
        )
        for t in timestamps
    ]


def test_parses_rss_dates(spark):
    cases = [
        ("Sun, 01 Mar 2026 22:20:00 GMT", at(22, minutes=20)),
        ("Fri, 01 Mar 2026 22:20:00 +0200", at(20, minutes=20)),
        ("Sun, 1 Mar 2026 00:00:00 -0100", at(1)),
        ("Mon, 30 Feb 2026 22:20:00 GMT", None),
        ("Sun, 01 Mar 2026 25:20:00 GMT", None),
        ("Sun, 01 Mar 2026 22:20:00", None),
        ("yesterday", None),
        ("", None),
    ]
    assert_expression_results(
        spark, lambda value: times.from_iso_text(times.rss_date_to_iso(value)), cases
    )


def test_strip_and_squeeze_handle_unicode_whitespace(spark):
    values = [
        f"{char}a{char * 2}b{char}"
        for char in map(chr, [*range(1, 0x100), *range(0x1FF0, 0x2070), 0x3000])
    ]
    assert evaluate(spark, text.strip, values) == [value.strip() for value in values]
    assert evaluate(spark, text.squeeze, values) == [
        " ".join(value.split()) for value in values
    ]


def strict_json(value):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    return json.loads(
        value, parse_constant=int, object_pairs_hook=reject_duplicate_keys
    )


def cleaned_value(value):
    if not (value or "").strip():
        return None
    try:
        parsed = strict_json(value.strip())
    except ValueError:
        return value
    return parsed if isinstance(parsed, list | dict) else value


def json_like_texts():
    rng = random.Random(2)
    tokens = [*"[]{},:\"' \\1", ", ", '"a"', '"é\\n"', '"\\""', "null", "NaN", "[]"]
    texts = [
        None,
        "",
        " \t",
        "12",
        " [1] ",
        "[1,",
        "[1] x",
        "[1],[2]",
        "[1]]",
        '{"a":1,"a":2}',
        '["a",]',
        '["a\tb"]',
    ]
    texts += [
        '["a", "b, c", "", "\\u00e9", "null", null, 7, true, ["x"], {"k":"\\""}]',
        json.dumps(["x"] * 20_000),
    ]
    return texts + [
        "[" + "".join(rng.choices(tokens, k=rng.randint(0, 5))) + "]"
        for _ in range(3000)
    ]


def test_clean_json_encodes_every_input_as_valid_json(spark):
    texts = json_like_texts()
    cleaned = evaluate(spark, json_text.clean_json, texts)
    assert [*map(strict_json, cleaned)] == [*map(cleaned_value, texts)]


def test_json_elements_matches_python_parser(spark):
    def as_text(element):
        if element is None or isinstance(element, str):
            return element
        return json.dumps(element, ensure_ascii=False, separators=(",", ":"))

    texts = json_like_texts()
    expected = [
        [*map(as_text, value)] if isinstance(value, list) else None
        for value in map(cleaned_value, texts)
    ]
    actual = evaluate(
        spark,
        lambda value: F.transform(
            json_text.json_elements(value), json_text.element_text
        ),
        texts,
    )
    assert actual == expected


def test_clean_json_query_matches_python_parser(spark, data_dir):
    json_types = {type(None): "null", list: "array", dict: "object", str: "string"}
    expected = []
    for row in read_table(spark, data_dir, "raw_markets").collect():
        values = [
            cleaned_value(row.outcomes),
            cleaned_value(row.outcomeprices or row.outcome_prices),
        ]
        sizes = [len(value) if isinstance(value, list) else None for value in values]
        record_key = row["_extracted_at_epoch_ms"], row["_seq"]
        expected.append(
            (
                *record_key,
                *values,
                *(json_types[type(value)] for value in values),
                *sizes,
            )
        )
    actual = [
        (*row[:2], *map(strict_json, row[2:4]), *row[4:])
        for row in collect_sorted_rows(cleaning.clean_json(spark, data_dir))
    ]
    assert actual == sorted(expected, key=lambda row: row[:2])


def without_non_finite(value):
    if isinstance(value, dict):
        return {key: without_non_finite(item) for key, item in value.items()}
    if isinstance(value, list):
        return [*map(without_non_finite, value)]
    is_non_finite = value in ("NaN", "Infinity", "-Infinity") or (
        isinstance(value, float) and not math.isfinite(value)
    )
    return None if is_non_finite else value


def nulls_in(value):
    items = value.values() if isinstance(value, dict) else value
    return (
        sum(map(nulls_in, items))
        if isinstance(value, dict | list)
        else int(value is None)
    )


def test_json_documents_round_trip(spark, data_dir):
    originals = {
        row.record_id: row.asDict(True)
        for row in read_table(spark, data_dir, "market_records").collect()
    }
    rows = cleaning.json_document(spark, data_dir).collect()
    assert len(rows) == len(originals)
    for record_id, raw_json, null_count in rows:
        document = strict_json(raw_json)
        original = without_non_finite(originals[record_id])
        assert null_count == nulls_in(document)
        assert datetime.fromisoformat(document.pop("extracted_at")) == original.pop(
            "extracted_at"
        ).astimezone(UTC)
        assert document == original


def test_encoded_nested_columns_round_trip(spark, data_dir):
    originals = {
        row.record_id: row.asDict(True)
        for row in read_table(spark, data_dir, "market_records").collect()
    }
    columns = ["outcomes", "outcomeprices", "tags", "rewards"]
    rows = cleaning.encode_nested(spark, data_dir).collect()
    assert len(rows) == len(originals)
    for row in rows:
        expected = [
            without_non_finite(originals[row.record_id][name]) or None
            for name in columns
        ]
        assert [
            row[name] and without_non_finite(json.loads(row[name])) for name in columns
        ] == expected
        assert row.encoded_columns == sum(value is not None for value in expected)


def test_nested_helpers_support_arbitrary_schemas(spark):
    df = spark.sql(
        """SELECT map('k', array(double('nan'), 1.5D)) AS `a.b`, CAST(map() AS map<string,int>) AS empty,
                  named_struct('x', float('inf'), 'ñ', 'é') AS inner, NULL AS nothing"""
    )
    assert df.select(nested.json_document(df.schema)).first()[0] == (
        '{"a.b":{"k":[null,1.5]},"empty":{},"inner":{"x":null,"ñ":"é"},"nothing":null}'
    )
    encoded_df = nested.cast_null_columns_to_string(nested.encode_nested(df))
    assert {data_type for _, data_type in encoded_df.dtypes} == {"string"}
    assert encoded_df.first()["empty"] is None
    assert collect_rows(nested.nans_to_nulls(df)) == [
        ({"k": [None, 1.5]}, {}, (INF, "é"), None)
    ]

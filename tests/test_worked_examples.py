"""Small test cases with hand-calculated expected results."""

import json
from datetime import date

import pytest

from marketlake import schemas
from marketlake.functions.numbers import decimals_to_doubles
from marketlake.operators import audits, lake_health, series, teams
from marketlake.operators.resolutions import infer_market_resolutions
from marketlake.plans import cleaning, cleaning_sql
from tests.support import (
    assert_matches_sql,
    at,
    fact,
    make_df,
    lake_row,
    outcomes,
    price,
    collect_sorted_rows,
    make_star_schema,
)

LAKE_ROWS = [
    lake_row(at(1), 0, id="a", volume="1", outcomes=["A", "B"], outcomeprices=[]),
    lake_row(
        at(1), 1, marketid="a", volume="junk", outcomes=["A"], outcomeprices=["1"]
    ),
    lake_row(at(1), 2, volume="3"),
    lake_row(at(2), 0, id="a", volume="4", outcomes=["A"]),
]


def test_load_summary(spark):
    summary_df = lake_health.summarize_load(
        make_df(spark, schemas.RAW_MARKETS, LAKE_ROWS)
    )
    assert collect_sorted_rows(summary_df) == [
        (at(1), 3, 1, 1, 1, 1, 0),
        (at(2), 1, 0, 1, 0, 0, 1),
    ]


def test_staged_key_audit(spark):
    audit_df = audits.audit_keys(
        {"staged": audits.staged_keys(make_df(spark, schemas.RAW_MARKETS, LAKE_ROWS))}
    )
    assert collect_sorted_rows(audit_df.drop("origin")) == [
        ("market", 4, 1, 1, 2),
        ("market_fact", 4, 1, 1, 1),
        ("outcome", 3, 0, 1, 1),
        ("outcome_fact", 3, 0, 1, 1),
        ("outcome_position", 3, 0, 1, 1),
    ]


def test_daily_candles(spark):
    prices = [
        price(hour, "a:0", p)
        for hour, p in [(0, None), (1, 0.5), (2, 0.75), (3, 0.25), (23, 0.4), (24, 0.1)]
    ]
    candles_df = decimals_to_doubles(
        series.build_outcome_daily_candles(
            make_df(spark, schemas.FACT_OUTCOME_SNAPSHOT, prices)
        )
    )
    assert [row[2:] for row in collect_sorted_rows(candles_df)] == [
        (date(2026, 3, 1), 0.5, 0.75, 0.25, 0.4, 4),
        (date(2026, 3, 2), 0.1, 0.1, 0.1, 0.1, 1),
    ]


def test_team_volume(spark):
    snapshots = [
        (-200, "m1", 0),
        (1, "m1", 10),
        (2, "m1", 15),
        (1, "m2", 0),
        (2, "m2", 7),
        (1, "m3", 0),
        (2, "m3", 99),
    ]
    outcome_rows = (
        outcomes("m1", "Ant", "Bee")
        + outcomes("m2", "Cat", "Ant")
        + outcomes("m3", "Yes", "No")
    )
    tables = make_star_schema(
        spark,
        dim_outcome=outcome_rows,
        fact_market_snapshot=[fact(*snapshot) for snapshot in snapshots],
    )
    volumes_df = teams.compute_team_volume(
        dim_outcome=tables.dim_outcome, facts=tables.fact_market_snapshot, now=at(3)
    )
    assert collect_sorted_rows(volumes_df) == [
        ("Ant", 2, 12, "m2"),
        ("Bee", 1, 5, "m1"),
        ("Cat", 1, 7, "m2"),
    ]


def test_market_resolutions(spark):
    price_history = [
        (0, 0.5, 0.5),
        (6, 0.25, 0.75),
        (7, 0.9, None),
        (30, 0.1, 0.2),
        (31, 1, None),
    ]
    prices = [
        price(hour, f"won:{outcome_index}", probs[outcome_index])
        for hour, *probs in price_history
        for outcome_index in (0, 1)
    ]
    prices += [
        price(1, f"{market_id}:{outcome_index}", 0.5)
        for market_id in ("tied", "open")
        for outcome_index in (0, 1)
    ]
    market_rows = [
        {"market_id": market_id, "closed": market_id != "open"}
        for market_id in ("won", "tied", "unpriced", "open")
    ]
    tables = make_star_schema(
        spark,
        dim_market=market_rows,
        dim_outcome=outcomes("won", "A", "B"),
        fact_outcome_snapshot=prices,
    )
    resolutions_df = infer_market_resolutions(
        tables.dim_market, tables.dim_outcome, tables.fact_outcome_snapshot
    )
    assert collect_sorted_rows(decimals_to_doubles(resolutions_df)) == [
        ("tied", "tied", at(1), 0.5, None, None, 0, None, None, None),
        ("unpriced", "unpriced", None, None, None, None, 0, None, None, None),
        ("won", "resolved", at(30), 0.2, "won:1", "B", 2, (0.5 + 0.125) / 2, 0.5, 0.75),
    ]


@pytest.mark.parametrize(
    ("query", "statement", "documents"),
    [
        (cleaning.project_market, cleaning_sql.MARKET_ATTRIBUTES, ["raw"]),
        (
            cleaning.project_market_snapshot,
            cleaning_sql.MARKET_MEASURES,
            ["raw", "outcomes", "outcome_prices"],
        ),
    ],
    ids=["dimension", "facts"],
)
def test_projections_preserve_full_raw_record(
    spark, data_dir, duck, query, statement, documents
):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop(*documents), duck, statement)
    for epoch_ms, *json_strings in result_df.select("epoch_ms", *documents).collect():
        record, *_ = map(json.loads, json_strings)
        assert record["_extracted_at_epoch_ms"] == epoch_ms and "description" in record

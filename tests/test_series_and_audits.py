"""Tests for time-series operators and warehouse audits on synthetic fact tables."""

import json
from datetime import date
from decimal import Decimal

import pytest

from marketlake import schemas
from marketlake.operators import audits, series
from tests.support import (
    at,
    fact,
    make_df,
    outcomes,
    price,
    collect_sorted_rows,
    make_star_schema,
)


@pytest.fixture
def facts(spark):
    return lambda *rows: make_df(spark, schemas.FACT_MARKET_SNAPSHOT, rows)


@pytest.fixture
def prices(spark):
    def make_prices_df(prices_by_hour):
        rows = [
            price(hour, f"a:{n}", value)
            for hour, values in prices_by_hour.items()
            for n, value in enumerate(values)
        ]
        return make_df(spark, schemas.FACT_OUTCOME_SNAPSHOT, rows)

    return make_prices_df


def test_rolling_windows_are_time_based_with_inclusive_bounds(facts):
    ranges_df = series.compute_rolling_ranges(
        facts(fact(0, "a", 1), fact(24, "a", 5), fact(25, "a"), fact(50, "a"))
    )
    assert collect_sorted_rows(
        ranges_df, "snapshot_ts", "observations", "volume_change"
    ) == [
        (at(0), 1, 0),
        (at(24), 2, 4),
        (at(25), 2, 0),
        (at(50), 1, None),
    ]


def test_hourly_grid_forward_fills_without_backfilling(facts):
    filled_df = series.forward_fill_hourly(
        facts(fact(0, "a"), fact(2, "a", 5), fact(4, "a"), fact(5, "a", 3))
    )
    assert collect_sorted_rows(
        filled_df, "snapshot_ts", "observed", "volume", "traded"
    ) == [
        (at(0), True, None, None),
        (at(1), False, None, None),
        (at(2), True, 5, None),
        (at(3), False, 5, 0),
        (at(4), True, 5, 0),
        (at(5), True, 3, -2),
    ]


def test_volume_spikes_use_exact_median(facts):
    def make_snapshots(market_id, *deltas):
        return [
            fact(hour, market_id, Decimal(sum(deltas[:hour])).scaleb(-10))
            for hour in range(len(deltas) + 1)
        ]

    rows = [
        *make_snapshots("even", -5, 1, 1, 2, 15, 16),
        *make_snapshots("few", 1, 1, 1, 1, 99),
        *make_snapshots("idle", 0, 0, 0, 0, 1, 99),
    ]
    assert collect_sorted_rows(series.detect_volume_spikes(facts(*rows))) == [
        ("even", at(6), Decimal("16e-10"), Decimal("1.5e-10"))
    ]


def test_favourite_changes_ignore_ties_and_single_price_snapshots(prices):
    prices_by_hour = {
        0: (0.6, 0.4),
        1: (0.5, 0.5, 0),
        2: (None, 0.9),
        5: (0.2, 0.6, 0.2),
        6: (0.3, 0.7),
    }
    assert collect_sorted_rows(
        series.detect_favourite_changes(prices(prices_by_hour))
    ) == [("a", at(5), at(0), "a:0", "a:1", Decimal("0.6"))]


def test_market_state_uses_latest_non_null_value_per_measure(spark):
    tables = make_star_schema(
        spark,
        dim_market=[{"market_id": market_id} for market_id in ("a", "b", "later")],
        dim_outcome=outcomes("a", "Yes", "No"),
        fact_market_snapshot=[
            *(fact(1, "a", 1, liquidity=9), fact(2, "a", 2), fact(3, "a", 3)),
            *(fact(0, "b"), fact(3, "later")),
        ],
        fact_outcome_snapshot=[
            price(0, "a:1", 1),
            price(1, "a:0", 0.5),
            price(1, "a:1", 0.5),
            price(2, "a:1", None),
        ],
    )
    assert collect_sorted_rows(series.get_market_state_as_of(tables, at(2))) == [
        ("a", "a", at(2), 2, 9, "a:0", "Yes", Decimal("0.5")),
        ("b", "b", at(0), None, None, None, None, None),
    ]


def test_day_share_is_null_when_daily_volume_is_zero(spark, facts):
    facts_df = facts(
        fact(0, "a", 1),
        fact(1, "a", 4),
        fact(0, "b", 0),
        fact(23, "b", 1),
        fact(24, "b", 9),
    )
    ranked_df = series.rank_markets_by_daily_volume(
        facts_df, make_df(spark, schemas.DIM_MARKET, [("a",), ("b",)]), size=1
    )
    assert collect_sorted_rows(ranked_df, "market_id", "traded", "day_share") == [
        ("a", 3, 0.75),
        ("b", 0, None),
    ]


def test_rolls_up_volume_for_events_in_arrays_or_json_strings(spark, facts):
    cup_events = [{"slug": "cup"}, {"slug": "second"}]
    events = [
        cup_events,
        json.dumps(cup_events),
        [{"slug": 7}],
        [{"slug": ""}],
        {"slug": "no list"},
        "[{",
        None,
    ]
    raw_records = [*(json.dumps({"events": value}) for value in events), "{", None]
    dim_market = make_df(
        spark,
        schemas.DIM_MARKET,
        [{"market_id": str(n), "raw": raw} for n, raw in enumerate(raw_records)],
    )
    facts_df = facts(
        *(fact(hour, str(n), hour) for n in range(10) for hour in (0, 1)),
        fact(24, "0", 30),
    )
    assert collect_sorted_rows(series.roll_up_event_volume(facts_df, dim_market)) == [
        ("all", None, None, 10, 10),
        ("day", "cup", date(2026, 3, 1), 2, 2),
        ("day", "cup", date(2026, 3, 2), 1, 0),
        ("day", "unknown", date(2026, 3, 1), 8, 8),
        ("event", "cup", None, 2, 2),
        ("event", "unknown", None, 8, 8),
    ]


def test_key_audit_counts_null_and_duplicate_keys(spark):
    df = make_df(
        spark,
        "a string, b int",
        [("x", 1)] * 3 + [("x", None)] * 2 + [("X", 1), ("x ", 1)],
    )
    assert collect_sorted_rows(audits.audit_key(df, ["a", "b"])) == [(7, 2, 1, 2)]
    assert collect_sorted_rows(audits.audit_key(df.limit(0), ["a"])) == [(0, 0, 0, 0)]


def test_row_violating_two_foreign_keys_is_counted_for_each(spark):
    tables = make_star_schema(
        spark,
        dim_market=[("A",)],
        fact_outcome_snapshot=[price(0, "a:0", 1), price(1, "a:0", 1)],
    )
    assert collect_sorted_rows(audits.audit_foreign_keys(tables)) == [
        ("fact_outcome_snapshot", "market_id", "a", 2),
        ("fact_outcome_snapshot", "outcome_id", "a:0", 2),
    ]


def test_reconciles_outcome_facts_with_price_lists(facts, prices):
    market_facts_df = facts(
        fact(0, "a", outcomes="[1,2,3,4]", outcome_prices='["0.50","x",0.1]'),
        fact(1, "a", outcomes="[1]", outcome_prices="null"),
    )
    mismatches_df = audits.audit_outcome_facts(
        market_facts_df, prices({0: (0.5, None, None), 1: (None,)})
    )
    assert collect_sorted_rows(
        mismatches_df, "snapshot_ts", "outcome_id", "problem"
    ) == [
        (at(0), "a:2", "differs"),
        (at(0), "a:3", "missing"),
        (at(1), "a:0", "unexpected"),
    ]


def test_quote_anomalies_use_exact_comparisons(facts, prices):
    quotes_df = facts(
        fact(0, "a", best_bid=0.5, best_ask=0.5),
        fact(1, "a", best_bid=0.6, best_ask=0.5),
    )
    prices_df = prices(
        {0: (0.51, 0.51), 1: (0.51, "0.5100000001"), 2: (0.1,), 3: (0.1, 0.1, None)}
    )
    assert collect_sorted_rows(audits.quote_anomalies(quotes_df, prices_df)) == [
        (at(1), "a", "crossed", Decimal("0.1")),
        (at(1), "a", "sum_off", Decimal("0.0200000001")),
    ]


def test_snapshot_gaps_distinguish_outages_from_skipped_records(facts):
    facts_df = facts(fact(0, "a"), fact(4, "a"), fact(5, "a"), fact(2, "b"))
    assert collect_sorted_rows(audits.snapshot_gaps(facts_df)) == [
        ("a", at(1), at(3), 3, 2)
    ]


def test_detects_stale_active_markets(spark, facts):
    active_flags = {"fresh": True, "stale": True, "unseen": True, "unknown": None}
    dim_market = make_df(
        spark,
        schemas.DIM_MARKET,
        [
            {"market_id": market_id, "active": flag}
            for market_id, flag in active_flags.items()
        ],
    )
    stale_df = audits.stale_active_markets(
        dim_market, facts(fact(1, "fresh"), fact(0, "stale")), now=at(25)
    )
    assert collect_sorted_rows(stale_df, "market_id", "silent_hours") == [
        ("stale", 25),
        ("unseen", None),
    ]

"""Tests for current and point-in-time rankings."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from marketlake import schemas
from marketlake.operators import rankings
from marketlake.operators.backlog import rank_with_backlog
from marketlake.operators.past_rankings import get_point_in_time_rankings
from marketlake.plans import rankings as queries
from marketlake.plans.rankings_sql import ALL_RANKINGS
from tests.support import (
    assert_matches_sql,
    at,
    fact,
    make_df,
    collect_rows,
    lake_row,
    outcomes,
    price,
    collect_sorted_rows,
    make_star_schema,
)

NOW = at(48)


def markets(*market_ids):
    return [{"market_id": market_id} for market_id in market_ids]


def test_change_is_max_minus_min_and_latest_is_max(spark):
    series = {
        "9": [(23, 0), (24, 50), (30, 90), (60, 20)],
        "10": [(25, 0), (26, 70)],
        "once": [(30, 5)],
    }
    series |= {"never": [(30, None)], "orphan": [(25, 0), (26, 999)]}
    tables = make_star_schema(
        spark,
        dim_market=[("9", "  ", "Q"), ("10", None, "Q"), *markets("once", "never")],
        fact_market_snapshot=[
            fact(hour, market_id, liquidity=value)
            for market_id in series
            for hour, value in series[market_id]
        ],
    )
    ranked_df = rankings.rank_markets(
        tables.fact_market_snapshot, tables.dim_market, rankings.TOP_LIQUIDITY_24H, NOW
    )
    assert collect_rows(ranked_df) == [
        (1, "10", "Q", 70, 70),
        (2, "9", "  ", 70, 90),
        (3, "once", "once", 0, 5),
    ]


def test_rank_markets_ignores_nan_and_defaults_to_current_time(spark):
    now = datetime.now(UTC)
    volume_by_age = {25: 0.0, 3: 1.0, 2: float("nan"), 1: 4.0}
    rows = [
        (now - timedelta(hours=age), "a", volume)
        for age, volume in volume_by_age.items()
    ]
    facts_df = make_df(
        spark, "snapshot_ts timestamp, market_id string, volume double", rows
    )
    ranked_df = rankings.rank_markets(
        facts_df,
        make_df(spark, schemas.DIM_MARKET, markets("a")),
        rankings.TOP_VOLUME_24H,
    )
    assert collect_rows(ranked_df) == [(1, "a", "a", 3.0, 4.0)]


def test_outcomes_without_a_probability_rank_last(spark):
    tables = make_star_schema(
        spark,
        dim_market=markets("a"),
        dim_outcome=outcomes("a", "Void", "Yes", "No"),
        fact_outcome_snapshot=[
            price(hour, outcome, probability)
            for outcome, values in {
                "a:0": (None, None),
                "a:1": (0.1, 0.3),
                "a:2": (0.9, 0.7),
                "a:3": (0, 1),
            }.items()
            for hour, probability in zip((30, 31), values)
        ],
    )
    assert collect_rows(
        rankings.rank_outcomes(tables, now=NOW), "title", "outcome_label", "change"
    ) == [
        (None, "Yes", Decimal("0.2")),
        (None, "No", Decimal("0.2")),
        (None, "Void", None),
    ]


def test_report_shows_zero_change_and_truncates_to_fifteen_rows(spark):
    active_markets = [
        {
            "market_id": f"m{n:02d}",
            "title": " ",
            "active": True,
            "updated_at": at(n) if n else None,
        }
        for n in range(23)
    ]
    tables = make_star_schema(
        spark,
        dim_market=[("flat", ""), *active_markets],
        fact_market_snapshot=[fact(30, "flat", "12345678.5")],
    )
    report_df = rankings.ranked_report(rankings.compute_all_rankings(tables, NOW))
    rows = {
        (name, rank): rest
        for name, rank, *rest in collect_sorted_rows(
            report_df, "report", "rank", "total", "line"
        )
    }
    assert len(rows) == 3 + 15
    assert rows["top_volume_7d", 1] == [1, "1. flat | change 0 | latest 12345678.5"]
    assert rows["most_active_markets", 15] == [
        20,
        "15. m08 | updated 2026-03-01T08:00:00Z",
    ]


def test_report_contains_all_seven_rankings(spark, data_dir, duck):
    assert_matches_sql(
        queries.ranked_report(spark, data_dir).drop("line"),
        duck,
        f"""SELECT * REPLACE (coalesce(nullif(title, ''), market_id) AS title),
                   count(*) OVER (PARTITION BY report) AS total
            FROM ({ALL_RANKINGS}) QUALIFY rank <= 15""",
    )


def test_backlog_overrides_stored_facts_and_ignores_superseded_records(spark):
    tables = make_star_schema(
        spark,
        dim_market=[("a", "old")],
        fact_market_snapshot=[fact(1, "a", 1), fact(2, "a", 10)],
    )
    rows = [
        lake_row(at(1), id="a"),
        lake_row(at(3), 0, id="a", volume="999"),
        lake_row(at(3), 1, id="a", volume="15", title="new"),
    ]
    raw_df = make_df(spark, schemas.RAW_MARKETS, rows)
    ranked_df = rank_with_backlog(
        tables.fact_market_snapshot,
        tables.dim_market,
        raw_df,
        rankings.TOP_VOLUME_7D,
        NOW,
    )
    assert collect_rows(ranked_df) == [(1, "a", "new", 5, 15)]


def test_lake_row_before_window_adds_market_but_not_its_measures(spark):
    stored_facts = [
        fact(hour, market_id, hour)
        for market_id in ("early", "orphan", "erased")
        for hour in (30, 34)
    ]
    tables = make_star_schema(
        spark, dim_market=markets("idle"), fact_market_snapshot=stored_facts
    )
    rows = [
        lake_row(at(1), id="early", volume="999"),
        *(lake_row(at(hour), id="erased") for hour in (30, 34)),
    ]
    raw_df = make_df(spark, schemas.RAW_MARKETS, rows)
    ranked_df = rank_with_backlog(
        tables.fact_market_snapshot,
        tables.dim_market,
        raw_df,
        rankings.TOP_VOLUME_24H,
        NOW,
    )
    assert collect_rows(ranked_df) == [(1, "early", "early", 4, 34)]


def test_point_in_time_rankings_match_brute_force(spark):
    rng = random.Random(4)

    def random_value():
        return rng.choice([None, 0, 0, 1, 2, rng.randrange(50)])

    facts = [
        fact(
            hour,
            f"m{market}",
            random_value(),
            liquidity=random_value() if market % 3 else 7,
        )
        for market in range(120)
        for start_hour in [rng.randrange(-20, 260)]
        for hour in range(start_hour, start_hour + rng.choice([1, 3, 30, 200]))
        if rng.random() < 0.5
    ]
    market_ids = {f"m{market}" for market in range(5, 120)}
    questions = [
        (
            question_id,
            rng.choice(rankings.MARKET_RANKINGS),
            at(rng.randrange(-40, 640), seconds=rng.choice([0, 1, 3599])),
        )
        for question_id in range(600)
    ]

    expected = []
    for question_id, ranking, asked_at in questions:
        values_by_market = {}
        for row in facts:
            in_window = (
                asked_at - timedelta(hours=ranking.hours)
                <= row["snapshot_ts"]
                <= asked_at
            )
            if (
                in_window
                and row["market_id"] in market_ids
                and row[ranking.measure] is not None
            ):
                values_by_market.setdefault(row["market_id"], []).append(
                    row[ranking.measure]
                )
        ranked_markets = sorted(
            (min(values) - max(values), market, max(values))
            for market, values in values_by_market.items()
        )
        expected += [
            (question_id, rank, ranking.name, market, -negated_change, latest)
            for rank, (negated_change, market, latest) in enumerate(
                ranked_markets[: ranking.size], start=1
            )
        ]

    log_rows = [
        (question_id, ranking.name, asked_at)
        for question_id, ranking, asked_at in questions
    ] + [(-1, "unmatched", at(50))]
    tables = make_star_schema(
        spark, dim_market=markets(*market_ids), fact_market_snapshot=facts
    )
    routed_df = make_df(
        spark, "question_id long, route string, asked_at timestamp", log_rows
    )
    assert (
        collect_sorted_rows(
            get_point_in_time_rankings(
                routed_df, tables.fact_market_snapshot, tables.dim_market
            )
        )
        == expected
    )

"""Tests for late data, duplicates, failures and restarts in streaming jobs. Chat messages are synthetic."""

import json
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from marketlake import schemas
from marketlake.sources.keyed_table import KeyedTable
from marketlake.streaming import markets, news, questions
from marketlake.streaming.runner import arrivals
from tests.support import (
    at,
    fact,
    make_df,
    lake_row,
    price,
    collect_sorted_rows,
    rss,
    make_star_schema,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, tmp_path, output):
    """Append rows to the input directory, then run the job from its checkpoint until all input is processed."""

    def run(job, schema, *rows, **options):
        make_df(spark, schema, rows).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        query = job(
            arrivals(spark, tmp_path / "inbox", schema),
            tmp_path / "checkpoint",
            output,
            **options,
        )
        query.awaitTermination()
        return query

    return run


def fail_after_call(func):
    """Wrap ``func`` to raise after it completes, so that Spark replays the batch."""

    def wrapper(*args, **kwargs):
        func(*args, **kwargs)
        raise RuntimeError("stopped before the commit")

    return wrapper


def test_market_state_is_independent_of_arrival_order(spark, deliver, output):
    latest_row = lake_row(at(5), id="a", volume="junk", liquidity="3")
    deliver(
        markets.keep_market_state,
        schemas.RAW_MARKETS,
        latest_row,
        lake_row(at(5), 1, title="no key"),
    )
    late_arriving_row = lake_row(
        at(-5), id="a", title="old", active=True, volume="7", liquidity="9"
    )
    deliver(
        markets.keep_market_state, schemas.RAW_MARKETS, late_arriving_row, latest_row
    )
    deliver(
        markets.keep_market_state, schemas.RAW_MARKETS, lake_row(at(6), title="no key")
    )
    assert collect_sorted_rows(markets.market_state_table(spark, output).rows()) == [
        ("a", at(-5), at(5), None, None, 7, 3)
    ]


def test_late_data_can_restore_market_to_leaderboard(spark, deliver, output):
    def make_volume_rows(hour, **volume_by_market):
        return [
            lake_row(at(hour), n, id=market_id, volume=str(volume))
            for n, (market_id, volume) in enumerate(volume_by_market.items())
        ]

    def collect_leaderboard():
        return collect_sorted_rows(
            markets.leaderboard_table(spark, output).rows(),
            "window_start",
            "market_id",
            "volume_24h",
        )

    first_batch = make_volume_rows(6, a=10, b=10) + make_volume_rows(7, a=15, b=14)
    deliver(markets.keep_volume_leaderboard, schemas.RAW_MARKETS, *first_batch, size=1)
    assert collect_leaderboard() == [(at(start), "a", 5) for start in (-12, -6, 0, 6)]
    deliver(
        markets.keep_volume_leaderboard,
        schemas.RAW_MARKETS,
        *make_volume_rows(5, b=8),
        size=1,
    )
    assert collect_leaderboard() == [
        (at(-18), "b", 0),
        *((at(start), "b", 6) for start in (-12, -6, 0)),
        (at(6), "a", 5),
    ]


def test_alert_is_emitted_when_earlier_snapshot_arrives(spark, deliver, output):
    first_batch = [
        price(1, "a:0", 0.3),
        price(2, "a:0", "0.3999999999"),
        price(4, "a:0", 0.9),
        price(5, "a:0", None),
    ]
    deliver(
        markets.raise_probability_alerts, schemas.FACT_OUTCOME_SNAPSHOT, *first_batch
    )
    assert markets.read_alerts(spark, output).isEmpty()
    deliver(
        markets.raise_probability_alerts,
        schemas.FACT_OUTCOME_SNAPSHOT,
        price(0, "a:0", 0.4),
        *first_batch,
    )
    assert collect_sorted_rows(
        markets.read_alerts(spark, output), "snapshot_ts", "change"
    ) == [(at(1), Decimal("-0.1"))]


def test_max_delay_bounds_state_size(spark, deliver, output):
    def run_and_count_state_rows(*hours):
        rows = [lake_row(at(hour), id="a", volume=str(hour)) for hour in hours]
        query = deliver(
            markets.keep_volume_leaderboard,
            schemas.RAW_MARKETS,
            *rows,
            max_delay="3 hours",
        )
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    assert (
        run_and_count_state_rows(*range(48))
        == run_and_count_state_rows(*range(48, 96))
        < 20
    )


def test_alert_query_is_stateless(spark, deliver, output):
    for parity in (0, 1):
        rows = [price(hour, "a:0", parity) for hour in range(parity, 100, 2)]
        query = deliver(
            markets.raise_probability_alerts, schemas.FACT_OUTCOME_SNAPSHOT, *rows
        )
        assert not query.lastProgress.stateOperators
    assert markets.read_alerts(spark, output).count() == 99


@pytest.mark.parametrize(
    ("job", "schema", "row_of"),
    [
        (
            markets.keep_market_state,
            schemas.RAW_MARKETS,
            lambda day: lake_row(at(24 * day), id=str(int(day))),
        ),
        (
            news.keep_stories,
            schemas.NEWS_FEEDS,
            lambda day: (int(2 * day), None, at(24 * day), "x", rss(f"{day // 1}")),
        ),
        (
            questions.keep_conversations,
            schemas.QUESTION_LOG,
            lambda day: (int(2 * day), 1, at(24 * day), "hola"),
        ),
    ],
    ids=["markets", "stories", "conversations"],
)
def test_small_batch_does_not_read_or_write_other_date_partitions(
    deliver, output, job, schema, row_of
):
    deliver(job, schema, row_of(0), row_of(9.5))
    # Corrupt the first day's partition so that any attempt to read it fails.
    first_day_files = [
        file
        for file in Path(output).rglob("*.parquet")
        if file.parent.name.endswith("=2026-03-01")
    ]
    for file in first_day_files:
        file.write_text("spoilt")
    deliver(job, schema, row_of(9))
    assert {file.read_text() for file in first_day_files} == {"spoilt"}


def test_late_question_merges_multi_day_conversations(spark, deliver, output):
    question_rows = [(n, 1, at(minutes=25 * n), "hola") for n in range(400)]
    deliver(
        questions.keep_conversations,
        schemas.QUESTION_LOG,
        *question_rows[:250],
        *question_rows[251:],
    )
    deliver(questions.keep_conversations, schemas.QUESTION_LOG, question_rows[250])
    assert collect_sorted_rows(
        questions.conversations_table(spark, output).rows(), "started_at", "questions"
    ) == [(at(), 400)]


def test_late_fetch_replaces_story_links(spark, deliver, output):
    titles = {"a": "Ant vs Bee", "c": "Cat vs Bee"}
    market_rows = [
        {"market_id": market_id, "title": title, "active": True}
        for market_id, title in titles.items()
    ]
    tables = make_star_schema(
        spark, dim_market=market_rows, fact_market_snapshot=[fact(6, "a"), fact(5, "c")]
    )
    job = partial(
        news.keep_news_links,
        dim_market=tables.dim_market,
        facts=tables.fact_market_snapshot,
    )
    for hour, title, expected_links in [
        (30, "BEE beats ant", [("a", "Ant")]),
        (5, "bee", [("c", "Bee")]),
        (4, "bee", []),
    ]:
        deliver(
            job, schemas.NEWS_FEEDS, (hour, None, at(hour), "x", rss((title, "u", "")))
        )
        assert (
            collect_sorted_rows(
                news.links_table(spark, output).rows(), "market_id", "term"
            )
            == expected_links
        )


def test_late_fetch_replaces_story_with_earlier_version(spark, deliver, output):
    deliver(
        news.keep_stories,
        schemas.NEWS_FEEDS,
        (1, None, at(5), "x", rss(("edited", "u", ""), ("no link", "", ""))),
    )
    late_fetches = [
        (2, None, at(-5), source, rss(("first", "u", ""))) for source in "xy"
    ]
    deliver(news.keep_stories, schemas.NEWS_FEEDS, *late_fetches)
    assert collect_sorted_rows(news.stories_table(spark, output).rows()) == [
        (source, "u", at(-5), "first") for source in "xy"
    ]


def test_route_counts_deduplicate_questions_across_batches(spark, deliver, output):
    deliver(questions.keep_route_counts, schemas.QUESTION_LOG, (1, 1, at(1), "NEWS"))
    deliver(
        questions.keep_route_counts,
        schemas.QUESTION_LOG,
        (1, 1, at(1), "NEWS"),
        (2, 1, at(0), "news"),
    )
    assert collect_sorted_rows(questions.route_counts_table(spark, output).rows()) == [
        (date(2026, 3, 1), "news_only", 2, 2)
    ]


def test_late_question_merges_conversations_idempotently(
    spark, deliver, output, monkeypatch
):
    def collect_conversations():
        return collect_sorted_rows(questions.conversations_table(spark, output).rows())

    last_ts = at(minutes=60, microseconds=1)
    question_rows = [
        (1, 7, at(minutes=-30), "hola"),
        (2, 7, at(minutes=30), "what?"),
        (3, 7, last_ts, None),
        (4, None, at(), ""),
    ]
    deliver(questions.keep_conversations, schemas.QUESTION_LOG, *question_rows)
    assert len(collect_conversations()) == 3
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", fail_after_call(KeyedTable.upsert))
        deliver(
            questions.keep_conversations, schemas.QUESTION_LOG, (5, 7, at(), "why?")
        )
    deliver(questions.keep_conversations, schemas.QUESTION_LOG, *question_rows)
    assert collect_conversations() == [
        (7, at(minutes=-30), at(minutes=30), 3, 2),
        (7, last_ts, last_ts, 1, 0),
    ]

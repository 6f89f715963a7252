"""Tests for warehouse loads: merge rules, idempotent retries and preservation of existing data."""

import json
from decimal import Decimal

import pytest

from marketlake import schemas
from marketlake.jobs.hourly import run_hourly
from marketlake.jobs.repair import repair
from marketlake.operators import rankings, records
from marketlake.sources.lake import Lake
from marketlake.sources.warehouse import Warehouse
from tests.support import (
    api_record,
    at,
    fact,
    make_df,
    lake_row,
    marker,
    outcomes,
    price,
    collect_sorted_rows,
    make_star_schema,
)

APRIL_OFFSET_HOURS = 31 * 24

LAKE_ROWS = [
    lake_row(
        at(1),
        0,
        id="a",
        title="first",
        volume="10",
        createdat="2026-02-01",
        updatedat="2026-02-09",
    ),
    lake_row(
        at(1),
        1,
        id="a",
        updated_at="2026-02-05",
        outcomes=["A", "B", "C"],
        outcomeprices=["0.5", "0.3", 0.2],
    ),
    lake_row(
        at(1, minutes=5),
        0,
        id="",
        marketid="a",
        updatedat="soon",
        outcomes=["A2", None],
        outcome_prices=["x"],
    ),
    lake_row(at(1), 2, title="no key", volume="1"),
    lake_row(
        at(2),
        0,
        market_id="old",
        title="renamed",
        volume="1e1",
        outcomes="[1,",
        outcomeprices=" ",
    ),
    lake_row(at(2), 1, id="a", title="last", volume="30"),
    lake_row(at(3), 0, id="unmarked"),
]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("lake"))
    lake.write(make_df(spark, schemas.RAW_MARKETS, LAKE_ROWS * 2))
    make_df(
        spark, schemas.LAKE_MARKERS, [marker(at(hour)) for hour in (1, 2, 4)]
    ).write.parquet(lake.markers_location)
    return lake


def collect_warehouse_rows(loader):
    return [collect_sorted_rows(table) for table in loader.warehouse.read()]


def test_recent_snapshots_prunes_date_partitions(spark, tmp_path, capsys):
    tables = make_star_schema(
        spark, fact_market_snapshot=[fact(24 * day, "a") for day in range(9)]
    )
    recent_df = rankings.get_recent_snapshots(
        Warehouse(spark, tmp_path).fill(tables).read().fact_market_snapshot, 3
    )
    assert collect_sorted_rows(recent_df, "snapshot_ts") == [
        (at(24 * day),) for day in (6, 7, 8)
    ]
    recent_df.explain("formatted")
    assert ">= 2026-03-06" in capsys.readouterr().out


def test_repair_rebuilds_recoverable_rows_and_quarantines_orphans(spark, tmp_path):
    outcome_fields = {"outcomes": '["A", "B"]', "outcome_prices": '["0.4", 0.6]'}
    raw_json = json.dumps({"title": "found", "active": True, "createdAt": "2026-03-01"})
    facts = [
        fact(1, "a", raw=raw_json, **outcome_fields),
        fact(2, "a", raw="[]"),
        fact(30, "lost", 7, raw="null", **outcome_fields),
    ]
    tables = make_star_schema(
        spark,
        fact_market_snapshot=facts,
        fact_outcome_snapshot=[price(1, "a:0", 0.9), price(1, "a:5", 0.1)],
    )
    warehouse = Warehouse(spark, tmp_path / "tables").fill(tables)
    quarantine = Warehouse(spark, tmp_path / "orphans")
    repair(warehouse, quarantine.root.path)

    repaired = warehouse.read()
    quarantined = quarantine.read()
    assert collect_sorted_rows(
        repaired.dim_market, "market_id", "title", "active", "created_at"
    ) == [("a", "found", True, at())]
    assert collect_sorted_rows(repaired.dim_outcome) == outcomes("a", "A", "B")
    assert collect_sorted_rows(repaired.fact_outcome_snapshot, "probability") == [
        (Decimal("0.4"),),
        (Decimal("0.6"),),
    ]
    assert collect_sorted_rows(
        quarantined.fact_market_snapshot, "market_id", "volume"
    ) == [("lost", 7)]
    assert collect_sorted_rows(quarantined.fact_outcome_snapshot, "outcome_id") == [
        ("a:5",),
        ("lost:0",),
        ("lost:1",),
    ]
    assert all(changes.isEmpty() for changes in repair(warehouse, quarantine.root.path))


def test_load_supports_typed_lake_columns(spark):
    schema = "id long, createdAt double, updated_at timestamp, volume double, bestBid double, best_bid double"
    measures = {"volume": 1e7, "bestBid": float("nan"), "best_bid": 0.0}
    row = lake_row(
        at(1), id=7, createdAt=at().timestamp(), updated_at=at(1), **measures
    )
    raw_df = make_df(spark, f"{schema}, {schemas.INGESTION_METADATA.toDDL()}", [row])
    assert collect_sorted_rows(
        records.get_latest_markets(raw_df), "market_id", "created_at", "updated_at"
    ) == [("7", at(), at(1))]
    ((volume, bid, raw_json),) = collect_sorted_rows(
        records.build_hourly_market_facts(raw_df), "volume", "best_bid", "raw"
    )
    assert (volume, bid, json.loads(raw_json)["bestBid"]) == (10_000_000, 0, None)


def test_hourly_pipeline_handles_empty_runs_and_is_idempotent(spark, tmp_path):
    def run_pipeline(*pages):
        report = run_hourly(
            spark,
            make_df(spark, schemas.API_PAGES, pages),
            tmp_path / "lake",
            tmp_path / "warehouse",
        )
        return list(report.values()), [
            collect_sorted_rows(table)
            for table in Warehouse(spark, tmp_path / "warehouse").read()
        ]

    assert run_pipeline() == ([], [[], [], [], []])
    assert run_pipeline((at(1), 0, "[]")) == ([0], [[], [], [], []])
    colliding_fields = dict.fromkeys(
        [
            "_record",
            "_texts",
            "record",
            "raw",
            "pos",
            "snapshot_ts",
            "count",
            "a.b",
            "",
        ],
        "x",
    )
    markets = [
        api_record(1, outcomes=["A"], outcomePrices=[0.25], **colliding_fields),
        api_record(2, outcomes=["A"], outcomePrices=[]),
    ]
    page = (at(2), 0, json.dumps(markets))
    counts, tables = run_pipeline(page)
    assert (counts, [*map(len, tables)]) == ([2], [2, 1, 2, 1])
    assert run_pipeline(page) == (counts, tables)

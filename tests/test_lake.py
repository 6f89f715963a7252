"""Tests for the raw data lake, its completion markers and its ingestion jobs."""

import json
import time

import pytest

from marketlake import schemas
from marketlake.jobs.extract import extract
from marketlake.operators import ingest, lake_health, records
from marketlake.sources.lake import Lake, LakeHour
from tests.support import (
    EDGE_CASE_PAGES,
    api_record,
    at,
    make_df,
    lake_row,
    marker,
    collect_sorted_rows,
)

INGESTION_METADATA_DDL = "_extracted_at string, _extracted_at_epoch_ms long, _dt string, _hour int, _seq long"


def make_pages_df(spark, *pages):
    return make_df(
        spark,
        schemas.API_PAGES,
        [(ts, offset, json.dumps(body)) for ts, offset, body in pages],
    )


def test_append_adds_columns_and_preserves_existing_types_and_files(spark, tmp_path):
    lake = Lake(spark, tmp_path / "a lake")
    assert (
        lake.write(
            make_df(
                spark,
                f"id string, active boolean, {INGESTION_METADATA_DDL}",
                [lake_row(at(1), id="1", active=True)],
            )
        )
        == 1
    )
    initial_files = set(lake.read().inputFiles())
    drifted_df = make_df(
        spark,
        f"ID long, active string, {INGESTION_METADATA_DDL}",
        [lake_row(at(2), ID=2, active="perhaps")],
    )
    lake.write(drifted_df.selectExpr("*", "array(1, 2) AS tags", "NULL AS nothing"))

    lake_df = lake.read()
    assert collect_sorted_rows(lake_df, "id", "active", "tags", "nothing", "_dt") == [
        ("1", True, None, None, "2026-03-01"),
        ("2", None, "[1,2]", None, "2026-03-01"),
    ]
    assert dict(lake_df.dtypes)["nothing"] == "string"
    assert initial_files < set(lake_df.inputFiles())
    assert (
        set(
            lake.read(
                [LakeHour("2026-03-01", 1), LakeHour("2026-03-09", 1)]
            ).inputFiles()
        )
        == initial_files
    )


def test_overwrite_replaces_all_data_unless_batch_is_empty(spark, tmp_path):
    lake = Lake(spark, tmp_path / "lake")
    assert lake.write(make_df(spark, INGESTION_METADATA_DDL), "append") == 0
    assert not (tmp_path / "lake").exists()
    lake.write(
        make_df(spark, f"old string, {INGESTION_METADATA_DDL}", [lake_row(at(1))])
    )
    lake.write(
        make_df(spark, INGESTION_METADATA_DDL, [lake_row(at(2))] * 2), "overwrite"
    )
    assert lake.write(make_df(spark, INGESTION_METADATA_DDL), "overwrite") == 0
    with pytest.raises(ValueError, match="read from it"):
        lake.write(lake.read(), "overwrite")
    with pytest.raises(ValueError, match="_dt"):
        lake.write(spark.range(1), "overwrite")
    with pytest.raises(ValueError, match="other than a lake"):
        Lake(spark, tmp_path).write(
            make_df(spark, INGESTION_METADATA_DDL, [lake_row(at(3))]), "overwrite"
        )
    assert collect_sorted_rows(lake.read(), "_hour") == [(2,), (2,)]
    assert "old" not in lake.read().columns


def test_reads_and_appends_to_externally_written_lake(spark, tmp_path):
    for name in ("a", "b"):
        df = make_df(
            spark,
            f"{name} string, {INGESTION_METADATA_DDL}",
            [lake_row(at(1), **{name: name})],
        )
        df.write.parquet(str(tmp_path), "append", ["_dt", "_hour"])
    lake = Lake(spark, tmp_path)
    lake.write(
        make_df(spark, f"c string, {INGESTION_METADATA_DDL}", [lake_row(at(1), c="c")])
    )
    assert collect_sorted_rows(lake.read(), "a", "b", "c") == [
        ("a", None, None),
        (None, "b", None),
        (None, None, "c"),
    ]
    assert dict(lake.read().dtypes)["_dt"] == "string"


def test_extract_rejects_empty_lake_location(spark):
    pages_df = make_pages_df(spark, (at(5), 0, [api_record(1)]))
    with pytest.raises(ValueError, match="lake_location"):
        extract(spark, pages_df, "")


def test_extract_preserves_fields_beyond_column_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "LAKE_WIDTH", 40)
    wide_record = api_record(
        "wide", **{f"f{number}": str(number) for number in range(5_001)}
    )
    input_records = [
        api_record("plain"),
        api_record("a", ID="b", _seq="theirs"),
        wide_record,
    ]
    assert (
        extract(
            spark, make_pages_df(spark, (at(5), 0, input_records)), str(tmp_path)
        ).rows_written
        == 3
    )
    raw_df = Lake(spark, tmp_path).read()
    assert len(raw_df.columns) < 50
    for record, (_, raw_json) in zip(
        input_records,
        collect_sorted_rows(records.project_markets(raw_df), "_seq", "raw"),
        strict=True,
    ):
        assert record.items() <= json.loads(raw_json).items()


def test_extract_ingests_edge_case_pages_without_data_loss(spark, tmp_path):
    pages_df = make_df(
        spark,
        schemas.API_PAGES,
        [(at(5), 2 * n, body) for n, body in enumerate(EDGE_CASE_PAGES)],
    )
    assert extract(spark, pages_df, str(tmp_path)).rows_written == 2 * len(
        EDGE_CASE_PAGES
    )
    stored_rows = collect_sorted_rows(
        Lake(spark, tmp_path).read().filter("_seq % 2 = 1"), "_seq", "x"
    )
    assert [text for _, text in stored_rows] == list(EDGE_CASE_PAGES.values())


def test_reconciliation_reports_status_of_each_run(spark):
    seqs = {1: [0], 2: [0], 3: [0, 1], 4: [0, 0], 5: [0]}
    raw_df = make_df(
        spark,
        schemas.RAW_MARKETS,
        [lake_row(at(hour), seq) for hour in seqs for seq in seqs[hour]],
    )
    reported_counts = [(2, 2), (3, 1), (4, 1), (5, 1), (5, 1), (6, 0)]
    markers_df = make_df(
        spark,
        schemas.LAKE_MARKERS,
        [marker(at(hour), count) for hour, count in reported_counts],
    )
    statuses = [
        row[-1]
        for row in collect_sorted_rows(
            lake_health.reconcile_markers(raw_df, markers_df)
        )
    ]
    assert statuses == ["unmarked", "short", "excess", "replayed", "ok", "ok"]
    readiness = collect_sorted_rows(
        lake_health.get_partition_readiness(raw_df, markers_df)
    )
    assert (readiness[0], readiness[-1]) == (
        (at(1), False, 1, None, None),
        (at(6), True, 0, at(6), 0),
    )

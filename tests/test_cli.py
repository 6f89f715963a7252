"""End-to-end CLI tests, from ingesting API pages to reporting."""

import json

import pytest

from marketlake import schemas
from marketlake.cli import main
from tests.support import api_record, at, make_df, rss


def test_pipeline_loads_pages_and_prints_report(spark, tmp_path, capsys):
    pages_path, lake_path, warehouse_path = (
        str(tmp_path / name) for name in ("pages", "lake", "warehouse")
    )
    rows = [
        (
            at(hour),
            0,
            json.dumps([api_record(1, title="Alpha vs Beta", volume=hour * 10)]),
        )
        for hour in (1, 2)
    ]
    make_df(spark, schemas.API_PAGES, rows).write.parquet(pages_path)

    main(
        [
            "run",
            "--pages",
            pages_path,
            "--lake",
            lake_path,
            "--warehouse",
            warehouse_path,
        ]
    )
    main(["report", "--warehouse", warehouse_path, "--now", "2026-03-01T03:00"])
    main(["sql", "--warehouse", warehouse_path, "SELECT upper(title) FROM dim_market"])
    main(["audit", "--warehouse", warehouse_path])
    stdout = capsys.readouterr().out
    assert "all keys are sound" in stdout
    assert "2026-03-01 02:00 loaded from 1 raw rows" in stdout
    assert "top_volume_24h\n1. Alpha vs Beta | change 10 | latest 20" in stdout
    assert "ALPHA VS BETA" in stdout


def test_answer_uses_fetched_news_feeds(spark, tmp_path, capsys):
    feeds_path, log_path, warehouse_path = (
        str(tmp_path / name) for name in ("feeds", "log", "warehouse")
    )
    # The headline and the chat message are synthetic test data.
    (tmp_path / "up.xml").write_text(rss("Águilas rest"), encoding="utf-8")
    make_df(spark, schemas.QUESTION_LOG, [(1, 1, at(), "any news?")]).write.parquet(
        log_path
    )

    outlet_args = [
        arg
        for name in ("up", "down")
        for arg in ("--outlet", name, (tmp_path / f"{name}.xml").as_uri())
    ]
    main(["fetch-news", "--feeds", feeds_path, *outlet_args])
    main(["init", "--warehouse", warehouse_path])
    main(
        [
            "answer",
            "--warehouse",
            warehouse_path,
            "--questions",
            log_path,
            "--feeds",
            feeds_path,
        ]
    )
    assert "Águilas rest" in capsys.readouterr().out
    assert spark.read.parquet(feeds_path).filter("xml IS NULL").first().source == "down"


def test_predefined_query_writes_output(spark, data_dir, tmp_path):
    main(["query", "top_volume_7d", data_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_missing_required_argument_exits():
    with pytest.raises(SystemExit):
        main(["extract", "--pages", "somewhere"])

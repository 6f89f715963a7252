"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from marketlake.operators.skew import join_skewed, deduplicate_within_batches
from marketlake.plans import (
    audits,
    cleaning,
    ingestion,
    news,
    questions,
    rankings,
    series,
)


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and lower the AQE size thresholds so small test data can count as skewed."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name in overrides:
        spark.conf.unset(name)


def test_skew_join_splits_hot_key_when_joining_own_aggregate(
    spark, capsys, as_if_large
):
    df = spark.range(100_000).selectExpr("id", "if(id < 100, id, 0) AS key")
    joined_df = join_skewed(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_explain_output(joined_df, capsys)


def test_batch_deduplication_preserves_all_distinct_rows(spark):
    df = spark.range(100_000, numPartitions=2).selectExpr(
        "if(id < 100, id, NULL) AS key", "'same' AS text"
    )
    deduplicated_rows = deduplicate_within_batches(df).collect()
    assert len(set(deduplicated_rows)) == 101 and len(deduplicated_rows) <= 120


def test_ranking_prunes_columns_pushes_down_filters_and_avoids_global_sort(
    spark, data_dir, capsys, as_if_large
):
    plan = get_explain_output(rankings.top_volume_7d(spark, data_dir), capsys)
    assert "GreaterThanOrEqual(snapshot_ts" in plan and "IsNotNull(volume)" in plan
    assert (
        "struct<snapshot_ts:timestamp,market_id:string,volume:decimal(28,10)>" in plan
    )
    assert "TakeOrderedAndProject" in plan and "partial_max" in plan
    assert "Broadcast" not in plan and "raw:string" not in plan


def test_hour_filter_is_pushed_down_on_unpartitioned_lake(spark, data_dir, capsys):
    plan = get_explain_output(ingestion.lake_scan_hour(spark, data_dir), capsys)
    assert "EqualTo(_dt" in plan and "EqualTo(_hour" in plan


@pytest.mark.parametrize(
    "query", [series.daily_volume_leaders, news.team_terms, news.market_news_links]
)
def test_top_k_per_group_applies_partial_limit_before_shuffle(
    spark, data_dir, capsys, query, as_if_large
):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_explain_output(query(spark, data_dir), capsys),
    )


@pytest.mark.parametrize(
    ("query", "parser", "calls"),
    [
        (ingestion.filter_active, "parseJson(concat", 1),
        (cleaning.explode_outcomes, "parseJson(concat", 2),
        (news.match_news, "from_xml", 1),
        (news.news_archive, "from_xml", 1),
    ],
)
def test_documents_are_parsed_once(spark, data_dir, capsys, query, parser, calls):
    assert get_explain_output(query(spark, data_dir), capsys).count(parser) == calls


@pytest.mark.parametrize(
    "query",
    [
        ingestion.filter_keywords,
        rankings.lake_to_weekly_ranking,
        audits.snapshot_gaps,
        audits.volume_regressions,
        news.match_news,
        news.market_news_links,
        news.news_price_impact,
        questions.answer_questions,
        questions.answers_as_asked,
        questions.frequent_unmatched_questions,
    ],
)
def test_avoids_cross_joins_and_uses_python_udfs_only_as_fallback(
    spark, data_dir, capsys, query, as_if_large
):
    plan = get_explain_output(query(spark, data_dir), capsys)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython|InPandas|InArrow", plan)
    guarded_udf_calls = re.findall(
        r"(?:_exact_records|_read_strictly)\(CASE WHEN", plan
    )
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == len(guarded_udf_calls)

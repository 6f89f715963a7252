"""Check that every query with a reference SQL statement returns exactly the same rows as that statement."""

import importlib

import pytest

from marketlake.plans import estimates
from marketlake.plans.catalogue import discover_queries
from tests.support import assert_same_rows, running, sql_rows

# These queries return JSON, natural-language text or estimates, and are tested separately.
WITHOUT_SQL = {
    "clean_json",
    "encode_nested",
    "json_document",
    "ranked_report",
    "model_sql_answers",
    "team_strength",
}
WITHOUT_SQL |= {"answer_evidence", "project_market", "project_market_snapshot"}


def queries_with_sql():
    for name, query in discover_queries().items():
        if name not in WITHOUT_SQL and query.__module__ != estimates.__name__:
            constant_name = "FAVOURED_OUTCOMES" if name == "adhoc_sql" else name.upper()
            yield pytest.param(
                query,
                getattr(
                    importlib.import_module(f"{query.__module__}_sql"), constant_name
                ),
                id=name,
            )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with running(spark, data_dir, selected_queries) as futures:
        yield futures


@pytest.mark.parametrize(("query", "statement"), list(queries_with_sql()))
def test_query_matches_reference_sql(results, duck, query, statement):
    columns, rows = results[query].result()
    expected_columns, expected_rows = sql_rows(duck, statement)
    assert list(columns) == expected_columns
    assert_same_rows(rows, expected_rows)

"""Tests for database publishing and ad hoc SQL queries."""

import pytest
from marketlake.operators.adhoc import QueryRefusedError, run_query
from tests.support import at, fact, collect_rows, outcomes, make_star_schema


@pytest.fixture(scope="module")
def tables(spark):
    return make_star_schema(
        spark, fact_market_snapshot=[fact(hour, f"m{hour}", hour) for hour in range(5)]
    )


def test_query_preserves_order_and_converts_nan_to_null(tables):
    sql = """-- words such as drop; are harmless in comments and texts
        WITH big AS (SELECT * FROM fact_market_snapshot WHERE volume >= :least)
        SELECT market_id, double('nan') AS x, 'insert; {x}' AS x FROM big ORDER BY volume DESC;
    """
    assert collect_rows(run_query(tables, sql, {"least": 2})) == [
        (f"m{n}", None, "insert; {x}") for n in (4, 3, 2)
    ]


def test_accepts_comments_generators_and_chained_ctes(tables):
    assert collect_rows(run_query(tables, "SELECT 1; -- done")) == [(1,)]
    sql = "WITH A AS (SELECT * FROM explode(array('reflect('))), `b c` AS (SELECT * FROM a) SELECT * FROM `b c`"
    assert collect_rows(run_query(tables, sql)) == [("reflect(",)]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "DROP VIEW dim_market",
        "CREATE TABLE made USING parquet AS SELECT 1",
        "INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT 1",
        "WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM t",
        "FROM dim_market INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT *",
        "SELECT 1; DROP VIEW dim_market",
        "SELECT 1; SELECT 2",
        "BEGIN DROP VIEW dim_market; END",
        "EXECUTE IMMEDIATE 'DROP VIEW dim_market'",
        "SET made.by.query = 1",
        "USE default",
        "CACHE TABLE dim_market",
        "SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet WITH other AS (SELECT 1",
        "SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet OPTIONS (a 'b'",
        "SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet (SELECT 1",
        "SELECT TRANSFORM(market_id) USING 'tee {folder}' AS (x) FROM dim_market",
        "WITH t AS (SELECT TRANSFORM(1) USING 'tee {folder}' AS (x)) SELECT (SELECT max(x) FROM t)",
        "SELECT java_method('java.lang.System', 'getProperty', 'user.name')",
        "SELECT 1 WHERE EXISTS (SELECT `REFLECT`/**/('java.lang.System', 'nanoTime'))",
        "SELECT count(*) OVER w FROM dim_market WINDOW w AS (ORDER BY try_reflect('java.lang.System', 'nanoTime'))",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'nanoTime')",
        "SELECT * FROM text.`{folder}`",
        "SELECT * FROM IDENTIFIER('text.`{folder}`')",
        "SELECT * FROM dim_market WHERE market_id IN (SELECT value FROM text.`{folder}`)",
        "SELECT * FROM other, (WITH other AS (SELECT 1) SELECT * FROM other)",
        "WITH other AS (SELECT * FROM other) SELECT * FROM other",
        "SELECT * FROM default.dim_market",
        "SELECT * FROM sql_keywords()",
        "SELECT '${{env:HOME}}'",
    ],
)
def test_rejects_unsafe_or_invalid_sql(spark, tables, tmp_path, text):
    with pytest.raises(QueryRefusedError):
        run_query(tables, text.format(folder=tmp_path / "written"))
    assert spark.catalog.tableExists("dim_market")
    assert not (tmp_path / "written").exists()

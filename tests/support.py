"""Helpers for building test data and comparing results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from marketlake import schemas
from marketlake.sources.warehouse import StarSchema

START = datetime(2026, 3, 1, tzinfo=UTC)


def at(hours=0, **kwargs):
    """Return the timestamp at the given offset from 2026-03-01 00:00 UTC."""
    return START + timedelta(hours=hours, **kwargs)


def make_df(spark, schema, rows=()):
    """Build a DataFrame from dicts or tuples, filling missing columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        dict(row) if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in rows
    ]
    for field in schema:
        for row in records:
            if (
                isinstance(field.dataType, DecimalType)
                and row.get(field.name) is not None
            ):
                row[field.name] = Decimal(str(row[field.name]))
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_star_schema(spark, **tables):
    return StarSchema(
        *(
            make_df(spark, schemas.TABLES[name], tables.get(name, ()))
            for name in StarSchema._fields
        )
    )


def iso(ts):
    return ts.isoformat().replace("+00:00", "Z")


def lake_row(extraction_ts, seq=0, **fields):
    return {
        "_extracted_at": iso(extraction_ts),
        "_extracted_at_epoch_ms": (extraction_ts - datetime.fromtimestamp(0, UTC))
        // timedelta(milliseconds=1),
        "_dt": extraction_ts.date().isoformat(),
        "_hour": extraction_ts.hour,
        "_seq": seq,
        **{
            name: json.dumps(value) if isinstance(value, list) else value
            for name, value in fields.items()
        },
    }


def marker(extraction_ts, row_count=1):
    return (
        extraction_ts.date().isoformat(),
        extraction_ts.hour,
        row_count,
        iso(extraction_ts),
    )


def fact(hour, market_id, volume=None, **fields):
    return {"snapshot_ts": at(hour), "market_id": market_id, "volume": volume, **fields}


def price(hour, outcome_id, probability):
    market_id = outcome_id.rpartition(":")[0]
    return {
        "snapshot_ts": at(hour),
        "market_id": market_id,
        "outcome_id": outcome_id,
        "probability": probability,
    }


def outcomes(market_id, *labels):
    return [
        (f"{market_id}:{index}", market_id, index, label)
        for index, label in enumerate(labels)
    ]


def api_record(market_id, **fields):
    return {"id": market_id, "slug": f"csgo-{market_id}", "active": True, **fields}


# Synthetic, valid API pages covering JSON parser edge cases. Each page has one ordinary record and one with
# an edge case in field x, and maps to the expected text of that field.
EDGE_CASE_PAGES = {
    f'[{json.dumps(api_record(1))}, {json.dumps(api_record(2))[:-1]}, "x": {raw_json}}}]': expected
    for raw_json, expected in [
        ('1, "x": 2', "2"),
        ('{"a":1,"a":2}', '{"a":1,"a":2}'),
        (f'"{"y" * 21_000_000}"', "y" * 21_000_000),
        ("[" * 30_000 + "]" * 30_000,) * 2,
        ("1" * 40,) * 2,
    ]
}


def rss(*items):
    """Build an RSS document. Each item is a title or a (title, link, date) tuple."""
    entries = [
        (item, f"link-{item}", "") if isinstance(item, str) else item for item in items
    ]
    body = "".join(
        f"<item><title>{t}</title><link>{u}</link><pubDate>{d}</pubDate></item>"
        for t, u, d in entries
    )
    return f"<rss><channel>{body}</channel></rss>"


def _sort_key(row):
    return [
        (value is None, f"{value:.9e}" if isinstance(value, float) else value)
        for value in row
    ]


def collect_rows(df, *columns):
    """Collect a DataFrame as a list of tuples, with timestamps converted to UTC."""
    rows = (df.select(*columns) if columns else df).collect()
    return [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]


def collect_sorted_rows(df, *columns):
    """Like :func:`collect_rows`, but sorted, with nulls last."""
    return sorted(collect_rows(df, *columns), key=_sort_key)


@contextmanager
def running(spark, data_dir, queries):
    """Run ``queries`` concurrently and yield a dict mapping each to a future of its (column types, rows).

    Four queries run at a time because a single small query leaves most cores idle.
    """

    def run_query(query):
        df = query(spark, data_dir)
        return dict(df.dtypes), collect_rows(df)

    pool = ThreadPoolExecutor(4)
    try:
        yield {query: pool.submit(run_query, query) for query in dict.fromkeys(queries)}
    finally:
        pool.shutdown(cancel_futures=True)


def evaluate(spark, expression, values, data_type="string"):
    """Apply ``expression`` to a column of ``values`` and return the results as a list."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in collect_rows(df.select(expression(df["value"])))]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal ignoring order, comparing floats to nine significant digits."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            assert (
                math.isclose(left, right, abs_tol=1e-12)
                if both_floats
                else left == right
            ), (actual_row, expected_row)


def sql_rows(conn, statement):
    """Run a DuckDB statement and return its column names and rows, with timestamps in UTC."""
    cursor = conn.execute(statement)
    column_names = [column[0] for column in cursor.description]
    rows = [
        tuple(v.replace(tzinfo=UTC) if isinstance(v, datetime) else v for v in row)
        for row in cursor.fetchall()
    ]
    return column_names, rows


def assert_matches_sql(df, conn, statement):
    column_names, expected = sql_rows(conn, statement)
    assert df.columns == column_names
    assert_same_rows(collect_rows(df), expected)

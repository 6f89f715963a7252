"""Parse market API responses into records.

The API has no schema, so a record is a map from field name to JSON value until it is flattened for the lake.

Spark's parser handles nearly all pages. It rejects duplicate keys, huge strings and deep nesting, and rounds very
long numbers; only those pages fall back to :class:`Page`. Their records hold small placeholders of the correct JSON
types, with the original text of each field in a second map, ``exact``.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.json_text import json_type, read_json
from marketlake.session import ship_package
from marketlake.sources.page_parser import Page

_RECORD_SCHEMA = "map<string,variant>"
_RECORDS_SCHEMA = f"array<{_RECORD_SCHEMA}>"
_EXACT_RECORDS_SCHEMA = "array<map<string, struct<like: string, text: string>>>"
# Matches a number that exceeds the maximum decimal precision.
_LONG_NUMBER_PATTERN = r"[:,\[]\s*+-?[0-9.]{39}"


def field(name: Column | str) -> Column:
    """Return the JSON value of a record's field, or null if it is missing. Names are case-sensitive."""
    return F.try_element_at("record", F.lit(name))


def field_text(name: Column | str) -> Column:
    """Return a record's field as text: a string's value, null for JSON null, otherwise the value's JSON text."""
    return F.coalesce(
        F.try_element_at("exact", F.lit(name)), field(name).cast("string")
    )


def _exact_records(bodies: pa.Array) -> pa.Array:
    def parse_records(body: str | None) -> list | None:
        try:
            return Page(body).records() if body else None
        except ValueError:
            return None

    field_type = pa.struct({"like": pa.string(), "text": pa.string()})
    page_type = pa.list_(pa.map_(pa.string(), field_type))
    # A page takes many times its size as Python objects, so convert each to Arrow before parsing the next.
    null_page = pa.nulls(1, page_type)
    pages = [
        (
            pa.array([parse_records(body.as_py())], page_type)
            if body.is_valid
            else null_page
        )
        for body in bodies
    ]
    return pa.concat_arrays(pages or [pa.nulls(0, page_type)])


def explode_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per record, replacing ``body`` with ``pos``, ``record`` and ``exact``.

    A page's elements are the items of a JSON array, the items in a ``{"data": [...]}`` envelope, or a
    single bare object. Non-object elements are dropped but still count toward ``pos``. Scalar and
    malformed bodies produce no rows and never fail the job.
    """
    passthrough_columns = [name for name in pages_df.columns if name != "body"]
    elements = read_json(
        F.col("body"),
        lambda get: F.coalesce(
            get("", _RECORDS_SCHEMA),
            get(".data", _RECORDS_SCHEMA),
            F.array(get("", _RECORD_SCHEMA)),
        ),
    )
    ship_package(pages_df.sparkSession)
    parse_exact_udf = F.arrow_udf(_exact_records, _EXACT_RECORDS_SCHEMA)
    parsed_df = pages_df.withColumn(
        "_records", F.when(~F.col("body").rlike(_LONG_NUMBER_PATTERN), elements)
    )
    with_fallback_df = parsed_df.select(
        *passthrough_columns,
        "_records",
        parse_exact_udf(F.when(F.isnull("_records"), F.col("body"))).alias("_exact"),
    )
    record_pairs_sql = """coalesce(
        transform(_records, record -> struct(record AS record, NULL AS exact)),
        transform(_exact, fields -> struct(
            transform_values(fields, (name, one) -> parse_json(one.like)) AS record,
            transform_values(fields, (name, one) -> one.text) AS exact)))"""
    records_df = with_fallback_df.select(
        *passthrough_columns, F.posexplode(F.expr(record_pairs_sql))
    ).select(*passthrough_columns, "pos", "col.*")
    return records_df.filter(F.isnotnull("record"))


def profile_field_types(records_df: DataFrame) -> DataFrame:
    """Return the record count and first/last seen timestamps for each field name and JSON type."""
    return (
        records_df.select(
            "extracted_at", F.explode("record").alias("field_name", "value")
        )
        .groupBy("field_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.min("extracted_at").alias("first_seen"),
            F.max("extracted_at").alias("last_seen"),
        )
    )

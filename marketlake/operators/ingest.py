"""Prepare API records for the lake: filter them, add ingestion metadata and flatten them."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from marketlake import schemas
from marketlake.functions.columns import let, lookup, once
from marketlake.functions.json_text import json_boolean, json_type
from marketlake.functions.text import contains_any, strip
from marketlake.functions.times import to_iso_text, utc_date, utc_hour
from marketlake.operators.substrings import find_substrings
from marketlake.sources.pages import field, field_text

DEFAULT_KEYWORDS = ("CSGO", "Counter-Strike")

# Once the lake has this many columns, new fields go into the JSON overflow column instead of their own.
LAKE_WIDTH = 1_000

_INFERRED_TYPES = {
    frozenset({"number"}): schemas.DOUBLE,
    frozenset({"boolean"}): schemas.BOOLEAN,
}

# Keyword settings totalling up to this many characters are sent to every task.
INLINE_SETTINGS_CHARS = 20_000


def is_open() -> Column:
    """Return whether a record's ``active`` is JSON true and neither ``closed`` nor ``archived`` is."""
    active, closed, archived = (
        json_boolean(field(name)).eqNullSafe(True)
        for name in ("active", "closed", "archived")
    )
    return active & ~closed & ~archived


def search_text() -> Column:
    """Build the text for keyword matching: title, question and slug, lower-cased and joined by spaces."""
    parts = (
        F.coalesce(field_text(name), F.lit(""))
        for name in ("title", "question", "slug")
    )
    return F.lower(F.concat_ws(" ", *parts))


def filter_keywords(records: DataFrame, keywords: Iterable[str] | str) -> DataFrame:
    """Keep the records that contain any of the literal ``keywords``, ignoring case.

    A single string is parsed as a comma-separated list. If there are no keywords, all records are kept.
    """
    raw_keywords = keywords.split(",") if isinstance(keywords, str) else keywords
    normalized = sorted({keyword.strip().lower() for keyword in raw_keywords} - {""})
    if not normalized:
        return records
    return (
        records.withColumn("_text", once(search_text()))
        .filter(contains_any(F.col("_text"), normalized))
        .drop("_text")
    )


def match_keyword_sets(
    texts: DataFrame,
    keyword_sets: DataFrame,
    max_inline_chars: int = INLINE_SETTINGS_CHARS,
) -> DataFrame:
    """Return one row per keyword set and matching row of ``texts``, with ``set_id`` in place of ``text``.

    ``texts`` has a :func:`search_text` in ``text``, and its other columns form the row key. ``keyword_sets``
    has ``set_id`` and comma-separated ``keywords``. Sets totalling up to ``max_inline_chars`` characters are
    evaluated during the scan, without a shuffle; above that, a substring join is used.
    """
    keywords = F.array_remove(
        F.transform(F.split("keywords", ","), lambda keyword: F.lower(strip(keyword))),
        "",
    )
    # Every search text contains a space, so using it as the keyword makes an empty set match every row.
    needles = F.when(F.size(keywords) > 0, keywords).otherwise(F.array(F.lit(" ")))
    parsed = keyword_sets.select("set_id", needles.alias("needles"))
    keys = [name for name in texts.columns if name != "text"]

    total_chars = keyword_sets.agg(
        F.count("*") + F.coalesce(F.sum(F.length("keywords")), F.lit(0))
    ).first()[0]
    if total_chars > max_inline_chars:
        exploded = parsed.select("set_id", F.explode("needles").alias("needle"))
        return (
            find_substrings(texts, exploded)
            .join(exploded, "needle")
            .select("set_id", *keys)
            .distinct()
        )

    all_sets = parsed.agg(F.collect_list(F.struct("set_id", "needles"))).scalar()
    matching_sets = F.filter(
        "_settings",
        lambda entry: F.exists(
            entry["needles"], lambda needle: F.contains("text", needle)
        ),
    )
    return texts.withColumn("_settings", all_sets).select(
        F.explode(matching_sets["set_id"]).alias("set_id"), *keys
    )


def with_extraction_time(
    rows: DataFrame, extracted_at: Column | str = "extracted_at"
) -> DataFrame:
    """Add the extraction timestamp as an ISO string, epoch milliseconds, UTC date and UTC hour."""
    return rows.withColumns(
        {
            "_extracted_at": to_iso_text(extracted_at),
            "_extracted_at_epoch_ms": F.unix_millis(extracted_at),
            "_dt": utc_date(extracted_at).cast("string"),
            "_hour": utc_hour(extracted_at),
        }
    )


def with_sequence_number(records: DataFrame) -> DataFrame:
    """Add ``_seq``, the record's position in its run."""
    return records.withColumn("_seq", F.col("page_offset") + F.col("pos"))


def _collect_field_stats(
    records: DataFrame, columns: Iterable[str], width: int, typed: bool
) -> list[Row]:
    """Collect statistics for up to ``width`` field names: existing ``columns`` first, then the most frequent.

    ``clashes`` flags names that occur alongside a case variant in the same record. If ``typed`` is set,
    ``types`` lists the field's JSON types.
    """
    lowercase_names = F.transform(F.map_keys("record"), lambda name: F.lower(name))
    column = F.lower("name")
    names_if_colliding = let(
        lowercase_names,
        lambda names: F.when(F.size(F.array_distinct(names)) < F.size(names), names),
    )
    fields = records.withColumn("_names", names_if_colliding).select(
        "_names", F.explode("record").alias("name", "value")
    )
    value_type = F.when(F.lit(typed), json_type(F.col("value")))
    field_stats = fields.groupBy("name").agg(
        F.count("*").alias("records"),
        F.bool_or(
            F.array_size(F.filter("_names", lambda name: name == column)) > 1
        ).alias("clashes"),
        F.array_remove(F.collect_set(value_type), "null").alias("types"),
    )
    return (
        field_stats.orderBy(~column.isin(list(columns)), F.desc("records"), "name")
        .limit(width)
        .collect()
    )


def _to_lake_string(name: Column, value: Column) -> Column:
    # Empty arrays and objects become null, but the literal string "[]" is preserved.
    text = F.coalesce(F.try_element_at("exact", name), value.cast("string"))
    return let(
        text,
        lambda text: F.when(
            ~text.isin("[]", "{}") | (json_type(value) == "string"), text
        ),
    )


def _cast_lake_field(name: str, kind: DataType) -> Column:
    text = F.try_element_at("_texts", F.lit(name))
    return json_boolean(field(name)) if kind == schemas.BOOLEAN else text.try_cast(kind)


def _is_lossy_cast(name: str, kind: DataType) -> Column:
    """Return whether casting the field ``name`` to type ``kind`` yields null or may lose precision."""
    cast_value = _cast_lake_field(name, kind)
    raw_text = _cast_lake_field(name, schemas.STRING)
    return cast_value.isNull() | (
        F.lit(kind == schemas.DOUBLE) & raw_text.rlike("[0-9.]{17}")
    )


def flatten(
    records: DataFrame, existing_schema: StructType | None = None, typed: bool = False
) -> DataFrame:
    """Flatten timestamped records into lake rows, with one lower-case column per field name.

    Columns keep their type from ``existing_schema``. New columns are strings, except for the three status flags
    and, if ``typed``, fields with only numbers or only booleans. Arrays and objects become JSON strings, or null
    if empty. ``records`` is scanned an extra time to discover the field names, so it should be cached.

    No field is dropped. The JSON overflow column ``_more_fields`` takes case collisions within a record, reserved
    metadata names, new fields beyond the column limit, and values that do not fit their column's type.
    """
    column_types = {
        entry.name.lower(): entry.dataType
        for entry in [*schemas.MARKET_FIELDS, *(existing_schema or [])]
    }
    reserved = {*schemas.INGESTION_METADATA.names, schemas.EXTRA_FIELDS_COLUMN, ""}
    width = max(LAKE_WIDTH, len(column_types))
    field_stats = _collect_field_stats(records, column_types, 2 * width, typed)

    case_variants = defaultdict(list)
    for stats in field_stats:
        column = stats.name.lower()
        if column not in reserved and (
            column in column_types
            or column in case_variants
            or len({*column_types, *case_variants}) < width
        ):
            case_variants[column].append(stats)

    columns = []
    field_to_column = {}
    casts_to_check = {}
    for column, variants in sorted(case_variants.items()):
        observed_types = frozenset(
            type_name for stats in variants for type_name in stats.types
        )
        data_type = column_types.get(column) or _INFERRED_TYPES.get(
            observed_types, schemas.STRING
        )
        variants.sort(key=lambda stats: (stats.name != column, stats.name))
        columns.append(
            F.coalesce(
                *(_cast_lake_field(stats.name, data_type) for stats in variants)
            ).alias(column)
        )
        for stats in variants:
            if stats.name == column or not stats.clashes:
                field_to_column[stats.name] = column
                if (
                    data_type != schemas.STRING
                    and column not in schemas.MARKET_FIELDS.names
                ):
                    casts_to_check[stats.name] = data_type

    if (
        casts_to_check
        or len(field_to_column) < len(field_stats)
        or len(field_stats) == 2 * width
    ):
        lossy_fields = F.array_compact(
            F.array(
                *(
                    F.when(_is_lossy_cast(name, data_type), name)
                    for name, data_type in casts_to_check.items()
                )
            )
        )
        extra_fields = F.map_filter(
            "_texts",
            lambda name, text: F.isnull(lookup(field_to_column, name))
            | (
                text.isNotNull()
                & F.array_contains(lossy_fields.cast("array<string>"), name)
            ),
        )
        columns.append(
            let(F.to_json(extra_fields), lambda text: F.when(text != "{}", text)).alias(
                schemas.EXTRA_FIELDS_COLUMN
            )
        )
    texts = F.transform_values("record", _to_lake_string)
    return (
        with_sequence_number(records)
        .withColumn("_texts", texts)
        .select(*columns, *schemas.INGESTION_METADATA.names)
    )

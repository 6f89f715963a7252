"""Schema-driven expressions that work on any table without hard-coding column names."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NullType,
    StructField,
    StructType,
)

from marketlake.functions.columns import named
from marketlake.functions.numbers import finite, nan_to_null

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _contains_floats(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _contains_floats(data_type.elementType)
    if isinstance(data_type, MapType):
        return _contains_floats(data_type.valueType)
    if isinstance(data_type, StructType):
        return any(_contains_floats(field.dataType) for field in data_type)
    return isinstance(data_type, FloatType | DoubleType)


def map_floats(
    value: Column, data_type: DataType, func: Callable[[Column], Column]
) -> Column:
    """Recursively apply ``func`` to every floating-point number in ``value``."""
    if not _contains_floats(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: map_floats(element, data_type.elementType, func)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, map_value: map_floats(map_value, data_type.valueType, func)
        )
    if isinstance(data_type, StructType):
        fields = [
            map_floats(value[field.name], field.dataType, func).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return func(value)


def to_finite_struct(fields: Iterable[StructField]) -> Column:
    """Combine the columns in ``fields`` into a struct, replacing NaN and infinite values with null at any depth."""
    return F.struct(
        *(
            map_floats(named(field.name), field.dataType, finite).alias(field.name)
            for field in fields
        )
    )


def to_json_text(value: Column, **options: str) -> Column:
    """Serialize an array, map or struct to JSON, keeping null fields and formatting timestamps in UTC."""
    return F.to_json(value, _JSON_OPTIONS | options)


def json_document(fields: Iterable[StructField]) -> Column:
    """Serialize the columns in ``fields`` to a strict JSON object that a database JSON column accepts."""
    return to_json_text(to_finite_struct(fields))


def count_nulls(value: Column, data_type: DataType) -> Column:
    """Recursively count the nulls in ``value``. A null array or struct counts as one."""
    if isinstance(data_type, MapType):
        return count_nulls(F.map_values(value), ArrayType(data_type.valueType))
    null_count = F.lit(0)
    if isinstance(data_type, ArrayType):
        null_count = F.aggregate(
            value,
            null_count,
            lambda acc, x: acc + count_nulls(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        null_count = sum(
            (count_nulls(value[field.name], field.dataType) for field in data_type),
            null_count,
        )
    return F.when(value.isNull(), 1).otherwise(null_count)


def nested_columns(df: DataFrame) -> list[str]:
    """Return the names of the array, map and struct columns in ``df``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]


def encode_nested(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns to JSON strings. Empty arrays and maps become null."""

    def encode(name: str) -> Column:
        json_text = to_json_text(named(name))
        if isinstance(df.schema[name].dataType, StructType):
            return json_text
        return F.when(F.size(named(name)) > 0, json_text)

    return df.withColumns({name: encode(name) for name in nested_columns(df)})


def cast_null_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast ``NullType`` columns to string, since Parquet cannot store them otherwise."""
    null_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NullType)
    ]
    return df.withColumns({name: named(name).cast("string") for name in null_columns})


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace every NaN in ``df`` with null. Supports duplicate column names, such as those produced by a join."""
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    cleaned_columns = [
        map_floats(F.col(field.name), field.dataType, nan_to_null)
        for field in renamed_df.schema
    ]
    return renamed_df.select(*cleaned_columns).toDF(*df.columns)

"""Run ad hoc Spark SQL queries against the warehouse after validating their parsed logical plans."""

import re
from collections.abc import Iterator, Mapping
from contextlib import suppress

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.nested import nans_to_nulls
from marketlake.sources.warehouse import StarSchema

# Class name substrings of plan nodes that write data, run a script, or defer an identifier until analysis.
_FORBIDDEN_NODES = ("InsertInto", "ScriptTransformation", "WithUnresolvedIdentifier")
_REFLECTION_FUNCTIONS = {"reflect", "try_reflect", "java_method"}
# Table-valued functions that are allowed because they generate rows only from their arguments.
_GENERATOR_FUNCTIONS = {
    "explode",
    "posexplode",
    "inline",
    "variant_explode",
    "json_tuple",
    "stack",
    "range",
}
_TRAILING_SEMICOLON_PATTERN = re.compile(
    r";(?>[\s;]|--[^\n]*|/\*.*?\*/)*+\Z", re.DOTALL
)


class QueryRefusedError(ValueError):
    """Raised when the SQL is not a single read-only query over the warehouse tables."""


def _iter_jvm_collection(collection: JavaObject) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()


def _parse_query(spark: SparkSession, sql: str) -> tuple[str, JavaObject]:
    """Return ``sql`` without a trailing semicolon, and its parsed plan. ``parseQuery`` accepts only queries."""
    if "${" in sql:
        raise QueryRefusedError(
            "a query may not refer to settings or environment variables"
        )
    for query in (sql, _TRAILING_SEMICOLON_PATTERN.sub("", sql)):
        with suppress(AnalysisException):
            return query, spark._jsparkSession.sessionState().sqlParser().parseQuery(
                query
            )
    raise QueryRefusedError(f"not a single read-only query: {sql!r}")


def _validate_plan(spark: SparkSession, plan: JavaObject) -> None:
    # Traverse every field of every node so that subqueries, windows and CTEs are validated too.
    product_class, iterable_class = (
        spark._jvm.Class.forName(name)
        for name in ("scala.Product", "scala.collection.Iterable")
    )
    stack = [(plan, frozenset(StarSchema._fields))]
    while stack:
        node, allowed_tables = stack.pop()
        node_type = node.getClass().getSimpleName()
        if any(forbidden in node_type for forbidden in _FORBIDDEN_NODES):
            raise QueryRefusedError(
                "a query may not write, run a script or compute a name"
            )
        if (
            node_type == "UnresolvedFunction"
            and node.nameParts().last().lower() in _REFLECTION_FUNCTIONS
        ):
            raise QueryRefusedError("a query may not call Java methods")
        if (
            node_type == "UnresolvedRelation"
            and node.tableName().lower() not in allowed_tables
        ):
            raise QueryRefusedError(f"{node.tableName()} is not a warehouse table")
        if node_type == "UnresolvedTableValuedFunction":
            name = node.name().mkString(".").lower()
            if name.removesuffix("_outer") not in _GENERATOR_FUNCTIONS:
                raise QueryRefusedError(f"{name} is not a warehouse table")

        if node_type == "UnresolvedWith":
            for cte in _iter_jvm_collection(node.cteRelations()):
                tables_with_cte = allowed_tables | {
                    cte._2().identifier().toString().lower()
                }
                stack.append(
                    (
                        cte._2(),
                        tables_with_cte if node.allowRecursion() else allowed_tables,
                    )
                )
                allowed_tables = tables_with_cte
            children = [node.child()]
        elif iterable_class.isInstance(node):
            children = _iter_jvm_collection(node)
        else:
            children = (
                _iter_jvm_collection(node.productIterator())
                if product_class.isInstance(node)
                else ()
            )
        stack += [
            (child, allowed_tables)
            for child in children
            if isinstance(child, JavaObject)
        ]


def register_temp_views(star: StarSchema[DataFrame]) -> SparkSession:
    """Register the four warehouse tables as temporary views of the same name and return their session."""
    for name, table in star.items():
        table.createOrReplaceTempView(name)
    return star.dim_market.sparkSession


def run_read_only_query(
    spark: SparkSession, sql: str, params: Mapping[str, object] | None = None
) -> DataFrame:
    """Like :func:`run_query`, but use the views already registered by :func:`register_temp_views`."""
    query, plan = _parse_query(spark, sql)
    _validate_plan(spark, plan)
    return nans_to_nulls(spark.sql(query, params))


def run_query(
    star: StarSchema[DataFrame], sql: str, params: Mapping[str, object] | None = None
) -> DataFrame:
    """Run ``sql``, preserving its row order and replacing NaN with null. ``params`` are bound to ``:name`` markers.

    The following are rejected before execution: DML and DDL, multiple statements, scripts, Java method calls,
    and references to any table or file other than the four warehouse tables and the query's own CTEs.
    """
    return run_read_only_query(register_temp_views(star), sql, params)

"""Collect the evidence for each answer: the model-generated query and its result rows, or why there are none."""

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.nested import to_json_text
from marketlake.functions.text import strip
from marketlake.operators import questions, rankings
from marketlake.operators.adhoc import (
    QueryRefusedError,
    register_temp_views,
    run_read_only_query,
)
from marketlake.operators.levels import union_all
from marketlake.operators.requests import RequestPolicy, call_per_row
from marketlake.operators.skew import join_skewed
from marketlake.session import checkpoint, require_settings, written
from marketlake.sources.warehouse import StarSchema

# Takes a system prompt and a user prompt, and returns the reply.
Model = Callable[[str, str], str]

# Statuses where the model responded but its query produced no rows.
FALLBACK_STATUSES = ("empty", "failed", "refused")

_QUERY_PROMPT = """Write one read-only Spark SQL query that answers the question, and nothing else.
The tables are:
{tables}
Write :now for the current time. Volume is cumulative: what a market traded is max(volume) - min(volume).
Show market titles and not only ids, and put the most relevant rows first."""

_QUERIES_PER_JOB = 16
_MAX_CONCURRENT_JOBS = 8
_ROWS_SCHEMA = "result_id string, position long, row string"
_PROBLEMS_SCHEMA = pa.schema(
    dict.fromkeys(["result_id", "problem", "detail"], pa.string())
)
_QUOTED_OR_COMMENT_PATTERN = (
    r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|`[^`]*+`|--[^\n]*+\n?|/\*.*?\*/"""
)


class Evidence(NamedTuple):
    """One row per question, plus the result ``rows`` of each ``result_id`` as JSON, ordered by ``position``."""

    questions: DataFrame
    rows: DataFrame


def normalise_query(reply: Column) -> Column:
    """Extract the SQL from a model reply, removing code fences, trailing semicolons and redundant whitespace."""
    query = strip(F.regexp_replace(reply, r"(?s)\A.*?```(?i:sql)?(.*?)```.*\z", "$1"))
    collapsed = F.regexp_replace(
        query, rf"(?s)\G((?:{_QUOTED_OR_COMMENT_PATTERN}|\S)*+)\s++", "$1 "
    )
    return F.rtrim(collapsed, F.lit("; "))


def _run_batch(
    spark: SparkSession, queries: Sequence[Row], now: datetime, folder: str
) -> list[dict]:
    """Run ``queries``, write their results under ``folder`` from the executors, and return any errors."""
    errors, planned_queries = [], {}

    def record_error(result_id: str, error: Exception) -> None:
        status = "refused" if isinstance(error, QueryRefusedError) else "failed"
        errors.append(
            {
                "result_id": result_id,
                "problem": status,
                "detail": str(error).strip().partition("\n")[0],
            }
        )

    for result_id, query in queries:
        try:
            planned_queries[result_id] = run_read_only_query(
                spark, query, {"now": now}
            ).select(
                F.lit(result_id).alias("result_id"),
                F.monotonically_increasing_id().alias("position"),
                to_json_text(F.struct("*")).alias("row"),
            )
        except (QueryRefusedError, PySparkException, Py4JJavaError) as error:
            record_error(result_id, error)

    # A runtime error in one query fails the whole job, so bisect the batch to isolate that query.
    pending_batches = [list(planned_queries)] if planned_queries else []
    while pending_batches:
        result_ids = pending_batches.pop()
        try:
            union_all(map(planned_queries.get, result_ids)).write.parquet(
                f"{folder}/{result_ids[0]}-{len(result_ids)}"
            )
        except (PySparkException, Py4JJavaError) as error:
            if len(result_ids) == 1:
                record_error(result_ids[0], error)
            else:
                pending_batches += [result_ids[::2], result_ids[1::2]]
    return errors


def _run_queries(
    star: StarSchema[DataFrame], queries: DataFrame, now: datetime, location: str
) -> DataFrame:
    """Run each distinct ``query``, and return the ``problem`` and ``detail`` of those that were refused or failed.

    Planning requires a SparkSession, so the SQL is streamed to the driver in batches. Result rows are never collected.
    """
    spark = register_temp_views(star)
    query_iter = (
        queries.select("result_id", "query").dropna().distinct().toLocalIterator()
    )
    batches = iter(lambda: list(islice(query_iter, _QUERIES_PER_JOB)), [])
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        for iteration in count():
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(_run_batch),
                    spark,
                    batch,
                    now,
                    f"{location}/rows",
                )
                for batch in islice(batches, _MAX_CONCURRENT_JOBS)
            ]
            if iteration and not futures:
                return spark.read.parquet(f"{location}/problems")
            errors = pa.Table.from_pylist(
                [error for future in futures for error in future.result()],
                _PROBLEMS_SCHEMA,
            )
            spark.createDataFrame(errors).coalesce(1).write.parquet(
                f"{location}/problems", mode="append"
            )


def _generate_queries(
    questions_df: DataFrame,
    star: StarSchema[DataFrame],
    model: Model | None,
    request_policy: RequestPolicy,
) -> DataFrame:
    """Generate a ``query`` for each distinct ``question`` about the data, setting ``error`` if the model call fails."""
    is_data_question = ~F.col("route").isin(questions.NEWS_ONLY, questions.SMALL_TALK)
    distinct_questions = (
        questions_df.filter(is_data_question).select("question").distinct()
    )
    if model is None:
        replies = distinct_questions.withColumns(
            dict.fromkeys(["reply", "error"], F.lit(None).cast("string"))
        )
    else:
        table_schemas = "\n".join(
            f"{name}({table.schema.toDDL()})" for name, table in star.items()
        )
        system_prompt = _QUERY_PROMPT.format(tables=table_schemas)
        replies = call_per_row(
            distinct_questions,
            "question",
            lambda question: model(system_prompt, question),
            request_policy,
        )
    queries = replies.select(
        "question", "error", normalise_query(F.col("reply")).alias("query")
    )
    return queries.withColumn("result_id", F.md5("query"))


def gather_evidence(
    question_log: DataFrame,
    star: StarSchema[DataFrame],
    model: Model | None,
    location: str,
    now: datetime | None = None,
    request_policy: RequestPolicy = RequestPolicy(),
    fallback_statuses: Collection[str] = FALLBACK_STATUSES,
) -> Evidence:
    """Generate a query for each question with ``model``, run it, and write the results to a new ``location``.

    ``model_status`` is ``rows``, ``empty``, ``failed``, ``refused``, ``down``, or ``skipped`` if the model was not
    called. ``answered_by`` is ``model``, ``template`` (the status is in ``fallback_statuses`` and the route maps to a
    ranking) or ``none``. ``result_id`` identifies a result set of ``row_count`` rows, which questions may share.
    ``error`` is set if the model was unavailable, or if its query failed with no fallback template. ``detail`` holds
    the message for any failure or refusal.
    """
    require_settings(location=location)
    spark = question_log.sparkSession
    now = now or datetime.now(UTC)
    questions_df = questions.with_route(question_log).select(
        "question_id", "question", "route", "wants_news"
    )
    questions_df = checkpoint(questions_df.distinct())
    ranked = rankings.compute_all_rankings(star, now)
    row_json = to_json_text(F.struct(*ranked.drop("report").columns))
    templates = ranked.select("report", F.col("rank").cast("long"), row_json).toDF(
        "result_id", "position", "row"
    )
    templates.write.parquet(f"{location}/rows/templates")

    queries = _generate_queries(questions_df, star, model, request_policy)
    query_errors = _run_queries(star, queries, now, location)
    result_rows = spark.read.schema(_ROWS_SCHEMA).parquet(
        f"{location}/rows", recursiveFileLookup=True
    )
    row_counts = result_rows.groupBy("result_id").agg(F.count("*").alias("row_count"))

    status = F.expr(
        """CASE WHEN error IS NOT NULL THEN 'down' WHEN query IS NULL THEN 'skipped'
                ELSE coalesce(problem, nvl2(row_count, 'rows', 'empty')) END"""
    )
    use_template = F.col("model_status").isin(list(fallback_statuses)) & F.col(
        "route"
    ).isin(list(questions.RANKING_ROUTES))
    query_results = join_skewed(
        join_skewed(queries, query_errors, ["result_id"], "left"),
        row_counts,
        ["result_id"],
        "left",
    )
    answered = (
        join_skewed(questions_df, query_results, ["question"], "left")
        .withColumn("model_status", status)
        .withColumn(
            "answered_by",
            F.when(status == "rows", "model")
            .when(use_template, "template")
            .otherwise("none"),
        )
        .selectExpr(
            *questions_df.columns,
            "model_status",
            "answered_by",
            "query",
            "CASE answered_by WHEN 'model' THEN result_id WHEN 'template' THEN route END AS result_id",
            "coalesce(error, if(model_status = 'failed' AND answered_by = 'none', detail, NULL)) AS error",
            "coalesce(error, detail) AS detail",
        )
    )
    with_row_counts = join_skewed(answered, row_counts, ["result_id"], "left").fillna(
        0, ["row_count"]
    )
    return Evidence(
        written(
            with_row_counts.select(*answered.columns, "row_count"),
            f"{location}/questions",
        ),
        result_rows,
    )


def summarise(evidence: Evidence) -> DataFrame:
    """Summarise how each question was answered, with the first and last market in its result and any error."""
    market_id = F.get_json_object("row", "$.market_id")
    first_last_markets = evidence.rows.groupBy("result_id").agg(
        F.min_by(market_id, "position").alias("first_market_id"),
        F.max_by(market_id, "position").alias("last_market_id"),
    )
    summary_cols = [
        "question_id",
        "route",
        "model_status",
        "answered_by",
        "row_count",
        *first_last_markets.columns[1:],
    ]
    summary = join_skewed(evidence.questions, first_last_markets, ["result_id"], "left")
    return summary.select(
        *summary_cols, F.isnotnull("error").alias("has_error"), "error"
    )

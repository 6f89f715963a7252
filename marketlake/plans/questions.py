"""Queries that classify and answer logged chat questions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.numbers import decimals_to_doubles
from marketlake.operators import answers, assistant, evidence, questions
from marketlake.operators.past_rankings import get_point_in_time_rankings
from marketlake.operators.requests import RequestPolicy
from marketlake.plans.settings import WAREHOUSE_NOW
from marketlake.session import create_scratch_dir
from marketlake.sources.tables import read_for_parsing, read_table
from marketlake.sources.warehouse import read_star_schema


def _read_question_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "question_log")


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each question is about active markets, liquidity change, volume or news."""
    return questions.flag_topics(_read_question_log(spark, data_dir))


def question_news_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each question requests news, and whether it requests only news."""
    return question_topics(spark, data_dir).select(
        "question_id", "wants_news", "news_only"
    )


def question_small_talk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag small talk in the question log and classify it by kind."""
    return questions.small_talk(_read_question_log(spark, data_dir))


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each question a route: news, small talk, one of the seven rankings, or unmatched."""
    return questions.routed(_read_question_log(spark, data_dir))


def frequent_unmatched_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent unmatched questions, to help prioritise new routes."""
    return questions.find_frequent_unmatched(_read_question_log(spark, data_dir))


def answer_questions(
    spark: SparkSession, data_dir: str, now: datetime = WAREHOUSE_NOW
) -> DataFrame:
    """Join each question to its ranking rows, plus related news if requested."""
    question_log = _read_question_log(spark, data_dir)
    feeds = read_table(spark, data_dir, "news_feeds")
    return decimals_to_doubles(
        answers.answer_questions(
            question_log, read_star_schema(spark, data_dir), feeds, now
        )
    )


def answers_as_asked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time ranking for each volume and liquidity question, as of ``asked_at``."""
    star = read_star_schema(spark, data_dir)
    routed = questions.routed(_read_question_log(spark, data_dir), "asked_at")
    return decimals_to_doubles(
        get_point_in_time_rankings(routed, star.fact_market_snapshot, star.dim_market)
    )


def model_sql_answers(
    spark: SparkSession,
    data_dir: str,
    model: evidence.Model | None = None,
    now: datetime = WAREHOUSE_NOW,
    patience: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Generate a text answer for each question. Without a ``model``, use only rankings and news."""
    question_log = _read_question_log(spark, data_dir)
    feeds = read_table(spark, data_dir, "news_feeds")
    return assistant.answer_with_model(
        question_log,
        read_star_schema(spark, data_dir),
        feeds,
        model,
        now,
        patience=patience,
    )


def answer_evidence(
    spark: SparkSession,
    data_dir: str,
    model: evidence.Model | None = None,
    now: datetime = WAREHOUSE_NOW,
    patience: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Summarise the result of calling ``model`` for each question, distinguishing outages from empty results."""
    question_log = _read_question_log(spark, data_dir)
    star = read_star_schema(spark, data_dir)
    return evidence.summarise(
        evidence.gather_evidence(
            question_log, star, model, create_scratch_dir(spark), now, patience
        )
    )

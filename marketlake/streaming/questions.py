"""Tables maintained from the stream of chat questions. Redelivered questions are deduplicated."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions.times import MICROS_PER_SECOND, utc_date
from marketlake.operators.questions import UNMATCHED, with_route
from marketlake.operators.skew import deduplicate_within_batches
from marketlake.schemas import DATE, TIMESTAMP, LONG, STRING, struct
from marketlake.session import cached
from marketlake.sources.files import Location
from marketlake.sources.keyed_table import KeyedTable
from marketlake.streaming.runner import (
    with_optional_watermark,
    build_staged_update_writer,
    build_update_writer,
    start,
)

ROUTE_COUNTS = struct(asked_date=DATE, route=STRING, questions=LONG, with_news=LONG)
SLOTS = struct(
    session_id=LONG,
    slot_start=TIMESTAMP,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    questions=LONG,
    unmatched=LONG,
)
CONVERSATIONS = struct(
    session_id=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    questions=LONG,
    unmatched=LONG,
)

SESSION_GAP_MINUTES = 30


def route_and_deduplicate(log: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Assign a route to each question in ``log``, drop its text, and remove duplicates."""
    routed = with_route(log).select(
        "question_id", "session_id", "asked_at", "route", "wants_news"
    )
    return with_optional_watermark(
        deduplicate_within_batches(routed), "asked_at", max_delay
    ).dropDuplicates(["question_id", "asked_at"])


def route_counts_table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(
        Location(spark, str(location)),
        ROUTE_COUNTS,
        ["asked_date", "route"],
        "asked_month",
    )


def route_counts(routed: DataFrame) -> DataFrame:
    """Count questions and news requests per UTC date and route in the output of :func:`route_and_deduplicate`."""
    grouped = routed.groupBy(utc_date("asked_at").alias("asked_date"), "route")
    return grouped.agg(
        F.count("*").alias("questions"), F.count_if("wants_news").alias("with_news")
    )


def keep_route_counts(
    log: DataFrame,
    checkpoint_location: str,
    location: str,
    max_delay: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert :func:`route_counts` of the stream ``log`` into the table at ``location``."""
    table = route_counts_table(log.sparkSession, location)
    counts = route_counts(route_and_deduplicate(log, max_delay)).withColumn(
        table.partition, F.trunc("asked_date", "month")
    )
    return start(build_update_writer(counts, table.upsert), checkpoint_location, every)


def conversations_table(spark: SparkSession, location: str) -> KeyedTable:
    folder = Location(spark, str(location)) / "conversations"
    return KeyedTable(folder, CONVERSATIONS, ["session_id", "started_at"], "start_day")


def aggregate_question_slots(
    routed: DataFrame, silence_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate each session's questions into slots: tumbling windows as long as the inactivity gap.

    A slot never spans two conversations, and even the busiest session has only a few dozen slots per day.
    """
    return (
        routed.groupBy("session_id", F.window("asked_at", f"{silence_minutes} minutes"))
        .agg(
            F.min("asked_at").alias("started_at"),
            F.max("asked_at").alias("ended_at"),
            F.count("*").alias("questions"),
            F.count_if(F.col("route") == UNMATCHED).alias("unmatched"),
        )
        .withColumn("slot_start", F.col("window.start"))
        .drop("window")
    )


def conversations(
    slots: DataFrame, silence_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Sessionize the output of :func:`aggregate_question_slots`, merging slots at most ``silence_minutes`` apart."""
    window = Window.partitionBy("session_id").orderBy("started_at")
    gap_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("ended_at").over(window)
    )
    return (
        slots.withColumn("opens", gap_micros > silence_minutes * 60 * MICROS_PER_SECOND)
        .withColumn(
            "conversation",
            F.count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("session_id", "conversation")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("questions").alias("questions"),
            F.sum("unmatched").alias("unmatched"),
        )
        .drop("conversation")
    )


def _get_affected_dates(df: DataFrame, silence_minutes: int) -> set[date]:
    """Return the UTC dates spanned by the conversations in ``df``, each padded by ``silence_minutes`` on both sides."""
    gap_micros = silence_minutes * 60 * MICROS_PER_SECOND
    bounds = (
        F.unix_micros("started_at") - gap_micros,
        F.unix_micros("ended_at") + gap_micros,
    )
    epoch_days = F.sequence(
        *(F.unix_date(utc_date(F.timestamp_micros(bound))) for bound in bounds)
    )
    return {
        day
        for (day,) in df.select(F.explode(epoch_days))
        .select(F.date_from_unix_date("col"))
        .distinct()
        .collect()
    }


def _join_on_overlap(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    intervals = right.selectExpr(
        "session_id AS session", "started_at AS since", "ended_at AS until"
    )
    return left.join(
        intervals,
        F.expr("session_id = session AND started_at <= until AND since <= ended_at"),
        how,
    )


def keep_conversations(
    log: DataFrame,
    checkpoint_location: str,
    location: str,
    silence_minutes: int = SESSION_GAP_MINUTES,
    max_delay: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the conversations table under ``location`` from the stream ``log``.

    Each micro-batch rebuilds the affected conversations from their slots, so a late question can extend one or
    merge two. Only the date partitions around those conversations are read.
    """
    spark = log.sparkSession
    slots = KeyedTable(
        Location(spark, str(location)) / "slots",
        SLOTS,
        ["session_id", "slot_start"],
        "slot_day",
    )
    table = conversations_table(spark, location)

    def rebuild_conversations(updates: DataFrame) -> None:
        slots.upsert(updates)
        updated_dates, margin_days = slots.partitions_of(updates), 1
        while True:
            dates_to_read = {
                day + timedelta(offset)
                for day in updated_dates
                for offset in range(-margin_days, margin_days + 1)
            }
            candidates = conversations(
                slots.read(dates_to_read).join(updates, "session_id", "left_semi"),
                silence_minutes,
            )
            with cached(_join_on_overlap(candidates, updates, "left_semi")) as rebuilt:
                if _get_affected_dates(rebuilt, silence_minutes) <= dates_to_read:
                    affected_dates = _get_affected_dates(rebuilt, 0)
                    unchanged = _join_on_overlap(
                        table.read(affected_dates), rebuilt, "left_anti"
                    )
                    replacements = rebuilt.withColumn(
                        table.partition, utc_date("started_at")
                    )
                    table.replace(affected_dates, unchanged.unionByName(replacements))
                    return
            margin_days *= 4

    routed = route_and_deduplicate(log.dropna(subset="session_id"), max_delay)
    slot_stream = aggregate_question_slots(routed, silence_minutes).withColumn(
        slots.partition, utc_date("slot_start")
    )
    return start(
        build_staged_update_writer(slot_stream, rebuild_conversations),
        checkpoint_location,
        every,
    )

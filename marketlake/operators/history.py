"""Per-market history of lake records, in extraction order.

A featured market can account for a large share of the lake, so to avoid skew no window spans all of a market's
records. Records are bucketed into time slices instead. One window runs within each slice, and a second runs
over one summary row per slice to carry state forward from earlier slices. The summaries grow with the lake, so
they are joined back with a sort-merge join and never broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from marketlake.functions.columns import once
from marketlake.operators import records
from marketlake.session import checkpoint

SLICE_SECONDS = 10
TRACKED_FIELDS = ("title", "active", "closed", "archived")

_SLICE_KEY = ["market_id", "slice"]


def _with_time_slice(
    df: DataFrame, value_columns: Sequence[str], slice_seconds: int
) -> DataFrame:
    order_columns = [
        F.col("_extracted_at_epoch_ms").alias("epoch_ms"),
        F.col("_seq").alias("seq"),
    ]
    deduplicated = df.select("market_id", *order_columns, *value_columns).distinct()
    return deduplicated.withColumn(
        "slice", F.floor(F.col("epoch_ms") / (1000 * slice_seconds))
    )


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy(*_SLICE_KEY).orderBy("epoch_ms", "seq")


def _across_slices_window() -> WindowSpec:
    return Window.partitionBy("market_id").orderBy("slice")


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def volume_regressions(raw: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Return the records whose cumulative volume is below their market's previous maximum."""
    parsed = records.filter_keyed_rows(raw).withColumn(
        "volume", once(records.measure("volume"))
    )
    sliced = _with_time_slice(
        parsed.filter(F.col("volume").isNotNull()), ["volume"], slice_seconds
    )
    prior_peaks = (
        sliced.groupBy(*_SLICE_KEY)
        .agg(F.max("volume").alias("peak"))
        .select(
            *_SLICE_KEY,
            F.max("peak").over(_before(_across_slices_window())).alias("carried_peak"),
        )
    )
    return (
        sliced.join(prior_peaks.hint("merge"), _SLICE_KEY)
        .withColumn(
            "earlier_peak",
            F.greatest(
                "carried_peak", F.max("volume").over(_before(_within_slice_window()))
            ),
        )
        .filter(F.col("volume") < F.col("earlier_peak"))
        .withColumn("shortfall", F.col("earlier_peak") - F.col("volume"))
        .select("epoch_ms", "seq", "market_id", "volume", "earlier_peak", "shortfall")
    )


def _find_candidate_version_starts(df: DataFrame, state: Column) -> DataFrame:
    """Return the records that may start a version: state changes and the first record of each slice."""
    slice_window = _within_slice_window()
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        (F.row_number().over(slice_window) - 1).alias("place"),
        F.count("*").over(full_slice_window).alias("slice_records"),
        (~state.eqNullSafe(F.lag(state).over(slice_window))).alias("differs"),
    ).filter("differs")


def _version_boundary(start: Column) -> Column:
    """Build a struct of a record's position within its market and its extraction time."""
    return F.struct(
        (F.col("records_before") + start["place"]).alias("position"),
        start["epoch_ms"].alias("epoch_ms"),
    )


def _slice_context(candidate_starts: DataFrame, state: Column) -> DataFrame:
    """Compute each slice's record and version offsets, whether it continues a version, and the next version start."""
    start = F.struct("place", "epoch_ms")
    slice_summaries = candidate_starts.groupBy(*_SLICE_KEY).agg(
        F.min_by(state, "place").alias("first_state"),
        F.max_by(state, "place").alias("last_state"),
        F.count("*").alias("candidates"),
        F.max("slice_records").alias("slice_records"),
        F.min(start).alias("first"),
        F.min(F.when(F.col("place") > 0, start)).alias("second"),
    )

    def sum_prior_slices(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(_before(_across_slices_window())), F.lit(0))

    first_start = F.when(F.col("continues"), F.col("second")).otherwise(F.col("first"))
    later_slices_window = _before(
        Window.partitionBy("market_id").orderBy(F.desc("slice"))
    )
    return slice_summaries.select(
        "*",
        F.col("first_state")
        .eqNullSafe(F.lag("last_state").over(_across_slices_window()))
        .alias("continues"),
        sum_prior_slices(F.col("slice_records")).alias("records_before"),
    ).select(
        *_SLICE_KEY,
        "continues",
        "records_before",
        sum_prior_slices(F.col("candidates") - F.col("continues").cast("int")).alias(
            "versions_before"
        ),
        F.sum("slice_records")
        .over(Window.partitionBy("market_id"))
        .alias("market_records"),
        F.min(F.when(first_start.isNotNull(), _version_boundary(first_start)))
        .over(later_slices_window)
        .alias("next_opening"),
    )


def market_history(
    raw: DataFrame,
    tracked_fields: Sequence[str] = TRACKED_FIELDS,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each market.

    A version is a run of consecutive records with equal ``tracked_fields``. Versions are numbered from 1, and
    reverting to earlier values starts a new one. ``valid_to`` is the start of the next version, or null for the latest.
    """
    state = F.struct(*tracked_fields)
    candidate_starts = checkpoint(
        _find_candidate_version_starts(
            _with_time_slice(
                records.filter_keyed_rows(raw), tracked_fields, slice_seconds
            ),
            state,
        )
    )
    boundary = _version_boundary(F.struct("place", "epoch_ms"))
    return (
        candidate_starts.join(
            _slice_context(candidate_starts, state).hint("merge"), _SLICE_KEY
        )
        .filter((F.col("place") > 0) | ~F.col("continues"))
        .withColumn(
            "next",
            F.coalesce(F.lead(boundary).over(_within_slice_window()), "next_opening"),
        )
        .select(
            "market_id",
            (
                F.col("versions_before") + F.row_number().over(_within_slice_window())
            ).alias("version"),
            *tracked_fields,
            F.timestamp_millis("epoch_ms").alias("valid_from"),
            F.timestamp_millis("next.epoch_ms").alias("valid_to"),
            (
                F.coalesce("next.position", "market_records") - boundary["position"]
            ).alias("records"),
        )
    )

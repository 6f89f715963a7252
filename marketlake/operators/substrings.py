"""Multi-pattern substring search for inputs too large to cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.skew import join_skewed

# Each pattern is looked up by its anchor: its longest prefix whose length is one of these widths.
_ANCHOR_WIDTHS = (1, 2, 4, 8)

# Number of hash slots for anchors. This caps the broadcast of occupied slots at 16 MB of integers.
_HASH_SLOTS = 1 << 22


def find_substrings(texts_df: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Return one row for each row of ``texts_df`` and each non-empty pattern (``needle``) found in its ``text``.

    The other columns of ``texts_df`` form the row key and are returned with ``needle``. Matching is literal and
    exact, and uses two equi-joins. The first looks up the lengths of the patterns whose anchor matches at each
    text position, and the second matches substrings of those lengths against the patterns. Both joins match at
    most one row per input row, so the cost scales with total text length rather than texts times patterns.
    """
    key_cols = [name for name in texts_df.columns if name != "text"]
    patterns_df = patterns_df.select("needle").filter(F.col("needle") != "").distinct()

    pattern_length = F.length("needle")
    anchor_width = F.greatest(
        *(F.when(pattern_length >= width, width) for width in _ANCHOR_WIDTHS)
    )
    anchors_df = patterns_df.groupBy(
        F.left("needle", anchor_width).alias("anchor")
    ).agg(F.collect_set(pattern_length).alias("lengths"))
    hash_slot = F.pmod(F.hash("anchor"), F.lit(_HASH_SLOTS))
    used_slots_df = anchors_df.select(hash_slot.alias("slot")).distinct()
    pattern_stats = patterns_df.agg(
        F.struct(
            F.max(pattern_length).alias("longest"),
            F.collect_set(anchor_width).alias("widths"),
        )
    ).scalar()

    # Extract the suffix at every position in one pass, truncated to the length of the longest pattern.
    suffix_regex = F.concat(
        F.lit("(?s)(?=(.{1,"), F.col("_shape.longest"), F.lit("})).")
    )
    suffixes_df = (
        texts_df.withColumn("_shape", pattern_stats)
        .select(
            *key_cols,
            "_shape",
            F.explode(F.regexp_extract_all("text", suffix_regex)).alias("_tail")
        )
        .select(*key_cols, "_tail", F.explode("_shape.widths").alias("_width"))
        .select(*key_cols, "_tail", F.left("_tail", "_width").alias("anchor"))
        # Most positions match no pattern. Drop them with a broadcast semi-join before the shuffle.
        .join(F.broadcast(used_slots_df), hash_slot == F.col("slot"), "left_semi")
    )
    candidates_df = (
        join_skewed(suffixes_df, anchors_df, ["anchor"])
        .select(*key_cols, "_tail", F.explode("lengths").alias("_length"))
        .select(*key_cols, F.left("_tail", "_length").alias("needle"))
    )
    # Repartition by row key: the join's partitioning would send all matches of a common pattern to one task.
    return (
        join_skewed(candidates_df, patterns_df, ["needle"], "left_semi")
        .select(*key_cols, "needle")
        .repartition(*key_cols)
        .distinct()
    )

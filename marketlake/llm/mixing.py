"""Mix sources to target weights with exact token budgets.

Each source's documents are ordered by hash, which gives a deterministic shuffle. A source is repeated for as many full
epochs as fit in its budget, followed by a partial epoch in hash order that stops exactly at the budget.

The cumulative sum of sizes is distributed: hashes are split into ranges, and each range is summed independently and
offset by the total of the preceding ranges. Hashes are uniform, so the ranges are balanced without sampling and a
dominant source causes no skew. Only hashes and sizes are sorted, with duplicates aggregated first. This yields one
cutoff per source. Each document's contribution follows from comparing its hash to the cutoff, so no text is shuffled.

Only built-in Spark functions are used, and only aggregates are collected to the driver.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.columns import named
from marketlake.llm.rows import wrap_rows, unwrap_with_results
from marketlake.session import broadcast_if_small, checkpoint, materialize_as_parquet

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

_ASCII_WHITESPACE = r"\x20\x09-\x0D"


def count_words(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(f"[^{_ASCII_WHITESPACE}]+")), F.lit(0)
    ).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate ``text`` after its first ``count`` words."""
    return F.array_join(
        F.slice(
            F.split(text, f"(?<=[^{_ASCII_WHITESPACE}])(?=[{_ASCII_WHITESPACE}])"),
            1,
            count.cast("int"),
        ),
        "",
    )


def _before(column: str, window: WindowSpec) -> Column:
    """Return the cumulative sum of ``column`` over ``window``, excluding the current row."""
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(column)


def _with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order: Column
) -> DataFrame:
    """Add ``place``, a zero-based row number within ``group_cols``, ordered by ``part`` and then ``order``.

    ``df`` must be materialized. Each partition is numbered independently and offset by the row count of the preceding
    partitions, so no single task has to process a whole group.
    """
    counts = df.groupBy(*group_cols, "part").count()
    offsets = counts.select(
        *group_cols,
        "part",
        _before("count", Window.partitionBy(*group_cols).orderBy("part")).alias(
            "start"
        ),
    )
    row_index = (
        F.col("start")
        + F.row_number().over(Window.partitionBy(*group_cols, "part").orderBy(order))
        - 1
    )
    return (
        df.join(offsets, [*group_cols, "part"])
        .withColumn("place", row_index)
        .drop("part", "start")
    )


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Look up ``weights`` by source name, falling back to ``default`` for unlisted and null sources."""
    weight_map = F.from_json(F.lit(json.dumps(weights)), "map<string,double>")
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default))
    )


def round_robin_weights(*weights: float) -> Weights:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = F.asc_nulls_last("source")
        numbered = _with_row_numbers(
            materialize_as_parquet(
                sources.orderBy(order).withColumn("part", F.spark_partition_id())
            ),
            [],
            order,
        )
        weight = F.lit([float(w) for w in weights])[F.col("place") % len(weights)]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` token budget to ``sources``, which must have ``source_size`` and ``weight`` columns.

    The total budget is ``share`` of the combined size, split by weight. Each source is capped at ``max_epochs`` times
    its size, and the excess is redistributed until no source exceeds its cap. Non-positive weights get a target of 0.
    """
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= cap
        total_budget, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size") * float(share),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_tokens_per_weight = (
            (total_budget - capped_tokens) / uncapped_weight
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources.withColumn(
                "target", F.least(cap, weight * tokens_per_weight)
            )
        tokens_per_weight = next_tokens_per_weight


def _compute_epoch_cutoffs(
    keyed: DataFrame, weights: Weights, share: float, max_epochs: float, range_bits: int
) -> DataFrame:
    """Return the ``source_size``, ``target``, number of full ``epochs`` and cutoff for each source's ``group``.

    The final partial epoch ends at ``cut``, a (key, size) pair, with ``left`` tokens of budget remaining. ``tied`` is
    true if multiple rows share that key and size. A source with no tokens has a null cutoff.
    """
    key_totals = keyed.groupBy("group", "key", "size").agg(
        F.sum("size").alias("tokens")
    )
    key_totals = materialize_as_parquet(key_totals).withColumn(
        "range", F.shiftright("key", 64 - range_bits)
    )
    range_totals = materialize_as_parquet(
        key_totals.groupBy("group", "range").agg(F.sum("tokens").alias("range_size"))
    )
    sources = range_totals.groupBy("group").agg(
        F.sum("range_size").alias("source_size")
    )
    targets = compute_source_targets(
        materialize_as_parquet(weights(sources.select("*", "group.source"))),
        share,
        max_epochs,
    )
    budget_sql = "CAST(round(target) AS LONG)"
    epoch_size_sql = "greatest(source_size, 1)"
    remainders = targets.selectExpr("group", f"{budget_sql} % {epoch_size_sql} AS rest")

    range_offsets = range_totals.withColumn(
        "range_start",
        _before("range_size", Window.partitionBy("group").orderBy("range")),
    )
    key_offsets = key_totals.withColumn(
        "within",
        _before("tokens", Window.partitionBy("group", "range").orderBy("key", "size")),
    )
    key_offsets = key_offsets.join(
        range_offsets.join(remainders, "group"), ["group", "range"]
    )
    cutoff_rows = key_offsets.withColumn(
        "left", F.expr("rest - range_start - within")
    ).filter("left >= 0 AND left < tokens")
    cutoffs = cutoff_rows.selectExpr(
        "group", "struct(key, size) AS cut", "left", "tokens > size AS tied"
    )
    budgets = targets.selectExpr(
        "group", "source_size", "target", f"{budget_sql} DIV {epoch_size_sql} AS epochs"
    )
    return materialize_as_parquet(budgets.join(cutoffs, "group", "left"))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    share: float = 1.0,
    max_epochs: float = 3,
    identity: Sequence[str] = ("doc_id",),
    source: str = "source",
    seed: int = 0,
    range_bits: int = 10,
) -> DataFrame:
    """Add ``size``, the source's ``source_size`` and ``target``, and ``taken`` (tokens used across all epochs).

    Within a source, ``taken`` sums to the rounded target and at most one document is truncated. Each source is summed
    over ``2 ** range_bits`` hash ranges, which does not affect the result. ``docs`` is scanned twice, or three times
    if a cutoff falls on duplicate rows. It is shuffled only if there are too many sources to broadcast.

    Null is treated as its own source. Null and negative sizes count as 0 and contribute no tokens. All rows are kept;
    duplicates are counted separately and are interchangeable. Output columns replace input columns of the same name.
    """
    # Wrap the source in a struct to make the join key null-safe.
    group = F.struct(named(source).alias("source"))
    size = F.greatest(size.cast("long"), F.lit(0))
    keyed = wrap_rows(
        docs,
        group=group,
        size=size,
        key=F.xxhash64(F.lit(seed), *map(named, identity), size),
    )
    cutoffs = _compute_epoch_cutoffs(keyed, weights, share, max_epochs, range_bits)

    sort_key = F.struct("key", "size")
    size = F.col("size")
    cutoff = F.col("cut")
    joined = keyed.join(broadcast_if_small(cutoffs), "group").withColumn(
        "place", F.lit(0)
    )
    if not cutoffs.filter("tied").isEmpty():
        is_tied = F.col("tied") & sort_key.eqNullSafe(cutoff)
        tied = checkpoint(
            joined.filter(is_tied).withColumn("part", F.spark_partition_id())
        )
        joined = joined.filter(~is_tied).unionByName(
            _with_row_numbers(tied, ["group"], F.col("key"))
        )
    tokens_at_cutoff = F.least(
        size, F.greatest(F.col("left") - F.col("place") * size, F.lit(0))
    )
    tokens_taken = F.col("epochs") * size + F.when(sort_key < cutoff, size).when(
        sort_key == cutoff, tokens_at_cutoff
    ).otherwise(0)
    return unwrap_with_results(
        joined.withColumn("taken", tokens_taken),
        "size",
        "source_size",
        "target",
        "taken",
    )


def build_mixed_corpus(
    docs: DataFrame, weights: Weights, text: str = "text", **options
) -> DataFrame:
    """Build the mixed corpus by word count, with the columns of ``docs``. ``options`` go to :func:`mix_sources`.

    Each row is repeated once per epoch that includes it. Text is truncated where a source's budget runs out.
    """
    identity = options.pop("identity", ("doc_id",))
    source = options.pop("source", "source")
    wrapped = wrap_rows(
        docs, identity=F.struct(*map(named, identity)), source=named(source)
    )
    content = F.col("row")[text]
    plan = mix_sources(
        wrapped, weights, count_words(content), identity=["identity"], **options
    ).filter("taken > 0")
    epochs = plan.withColumn(
        "left", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    )
    truncated = F.when(
        F.col("left") < F.col("size"), first_words(content, F.col("left"))
    ).otherwise(content)
    return epochs.select(
        *(
            (truncated if name == text else F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )

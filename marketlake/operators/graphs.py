"""Iterative graph algorithms on edge DataFrames.

Each iteration is a join and an aggregation, so high-degree nodes are partially aggregated within each task and
need no skew handling. Each iteration is checkpointed, and only a few aggregate metrics reach the driver.
"""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from marketlake.session import checkpoint, materialize_as_parquet

# Node tables up to this measured size are broadcast when joined to the edges. Larger ones use a shuffle join.
BROADCAST_BYTES = 16 * 1024 * 1024
_ROW_BYTES = 64


class _Checkpoint(NamedTuple):
    """A checkpointed DataFrame and the aggregate metrics observed while writing it."""

    rows: DataFrame
    totals: dict

    def for_join(self, *columns: Column) -> DataFrame:
        projected = self.rows.select(*columns)
        return (
            F.broadcast(projected)
            if (self.totals["bytes"] or 0) <= BROADCAST_BYTES
            else projected
        )


def _size(*text_columns: str) -> Column:
    return F.sum(sum(map(F.octet_length, text_columns), F.lit(_ROW_BYTES))).alias(
        "bytes"
    )


def _save(rows: DataFrame, *metrics: Column) -> _Checkpoint:
    observation = Observation()
    return _Checkpoint(checkpoint(rows.observe(observation, *metrics)), observation.get)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` in an undirected graph.

    ``edges`` has the columns ``node`` and ``other`` and must not contain self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into the
    neighbour with the smallest hash, itself included, and remaps the edges to the merged nodes. This removes a
    constant fraction of the nodes, so even a long chain needs only a logarithmic number of iterations.
    """
    node = F.col("node")
    other = F.col("other")
    component = F.col("component")
    endpoints = F.explode(F.array(node, other)).alias("node")
    size_metric = _size("node", "component")

    contractions: list[_Checkpoint] = []
    for step in count():
        hashed = [
            F.struct(F.xxhash64(F.lit(step), end).alias("hash"), end.alias("end"))
            for end in (node, other)
        ]
        candidates = edges.select(endpoints, F.least(*hashed).alias("best"))
        assignments = candidates.groupBy("node").agg(
            F.min("best")["end"].alias("component")
        )
        contraction = _save(assignments, size_metric)
        contractions.append(contraction)
        cross_edges = (
            edges.join(contraction.for_join(node, component.alias("a")), "node")
            .join(
                contraction.for_join(node.alias("other"), component.alias("b")), "other"
            )
            .filter("a != b")
        )
        edges = materialize_as_parquet(
            cross_edges.selectExpr(
                "least(a, b) AS node", "greatest(a, b) AS other"
            ).distinct()
        )
        if edges.isEmpty():
            break

    # Later iterations have fewer nodes, so compose the contractions in reverse order.
    components = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = components.for_join(
            node.alias("component"), component.alias("final")
        )
        joined = contraction.rows.join(final_labels, "component", "left")
        relabelled = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
        components = contraction._replace(rows=relabelled)
    return components.rows


def solve_laplacian(
    edges: DataFrame, tolerance: float, max_steps: int = 1_000
) -> DataFrame:
    """Solve ``(L + I) x = b`` to within ``tolerance`` and return the ``value`` of each ``node``.

    ``edges`` lists each edge in both directions as ``node, other, weight, pull``. ``L`` is the weighted
    Laplacian and ``b`` is the sum of ``pull`` per node. Uses conjugate gradients with a diagonal
    preconditioner, in the Chronopoulos-Gear variant that needs one pass per iteration. The rows of the
    inverse of ``L + I`` sum to 1, so the largest residual bounds the error of every value.
    """
    nodes = edges.groupBy("node").agg(
        F.sum("weight").alias("degree"), F.sum("pull").alias("residual")
    )
    state = _save(
        nodes.withColumns(dict.fromkeys(["value", "direction", "effect"], F.lit(0.0))),
        _size("node"),
    )

    residual = F.col("residual")
    scaled_residual = (residual / (F.col("degree") + 1)).alias("scaled")
    sender = F.col("node").alias("other")
    inflow = (F.col("weight") * F.col("scaled")).alias("inflow")
    state_aggs = [F.max(name).alias(name) for name in state.rows.columns[1:]]
    product = (F.max(residual) - F.sum("inflow")).alias("product")
    metrics = [
        _size("node"),
        F.max(F.abs(residual)).alias("error"),
        F.sum(residual * scaled_residual).alias("gamma"),
        F.sum(F.col("product") * scaled_residual).alias("delta"),
    ]

    alpha = previous_gamma = None
    for _ in range(max_steps):
        messages = edges.join(state.for_join(sender, scaled_residual), "other").select(
            "node", inflow
        )
        aggregated = (
            state.rows.unionByName(messages, allowMissingColumns=True)
            .groupBy("node")
            .agg(*state_aggs, product)
        )
        state = _save(aggregated, *metrics)
        if (state.totals["error"] or 0) <= tolerance:
            return state.rows.select("node", "degree", "value")

        gamma = state.totals["gamma"]
        delta = state.totals["delta"]
        beta = gamma / previous_gamma if previous_gamma else 0.0
        alpha = gamma / (delta - beta * gamma / alpha if previous_gamma else delta)
        previous_gamma = gamma
        updated = state.rows.selectExpr(
            "node",
            "degree",
            "residual",
            "value",
            f"residual / (degree + 1) + {beta}D * direction AS direction",
            f"product + {beta}D * effect AS effect",
        ).withColumns(
            {
                "residual": F.expr(f"residual - {alpha}D * effect"),
                "value": F.expr(f"value + {alpha}D * direction"),
            }
        )
        state = state._replace(rows=updated)
    raise ArithmeticError(f"no solution within {tolerance} after {max_steps} steps")

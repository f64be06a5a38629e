"""Build the flow (Sankey) diagram: source, AI handling, outcome, contact channel and handoff.

A flow matrix has one row per source, with its `total` and one count for each edge. The node and
edge operators accept a matrix computed here or one read from a published report.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.clock import ReportClock
from leadflow.functions.measures import total
from leadflow.functions.periods import FLOW_DAYS
from leadflow.functions.reuse import built_once
from leadflow.functions.rows import explode_rows
from leadflow.operators.cleaning import classify_flow
from leadflow.operators.funnel import rank_sources
from leadflow.operators.periods import filter_trailing_days
from leadflow.schemas import FLOW_COUNTS


class _Edge(NamedTuple):
    src: str
    dst: str


_ROOT = "src"

# Diagram edges, keyed by the matrix column that holds their weight.
_EDGES = {
    "ai": _Edge(_ROOT, "ai"),
    "sin_ai": _Edge(_ROOT, "sinai"),
    "ai_activo": _Edge("ai", "activo"),
    "ai_aband": _Edge("ai", "aband"),
    "ai_dup": _Edge("ai", "dup"),
    "sinai_activo": _Edge("sinai", "activo"),
    "sinai_aband": _Edge("sinai", "aband"),
    "sinai_dup": _Edge("sinai", "dup"),
    "call": _Edge("activo", "call"),
    "chat": _Edge("activo", "chat"),
    "call_cer": _Edge("call", "cer"),
    "call_sin": _Edge("call", "sincer"),
    "chat_cer": _Edge("chat", "cer"),
    "chat_sin": _Edge("chat", "sincer"),
}

# Node display names. The root node uses the name of its source.
_NODE_NAMES = {
    "ai": "Atendido AI",
    "sinai": "Sin AI",
    "activo": "Activo",
    "aband": "Abandonó",
    "dup": "Duplicado",
    "call": "Llamada humana",
    "chat": "Solo chat",
    "cer": "Asignado cerrador",
    "sincer": "Sin cerrador",
}


def flow_matrix(
    facts: DataFrame, clock: ReportClock, days: int = FLOW_DAYS
) -> DataFrame:
    """Compute the flow matrix for leads from the last `days` days.

    Leads are first counted by path. An edge's weight is the sum over paths that contain both of its
    endpoints, which is sufficient because edges only connect adjacent layers.
    """
    path_columns = ("handler", "bucket", "channel", "closer")
    paths = (
        classify_flow(filter_trailing_days(facts, clock, days))
        .withColumn("handler", F.when(F.col("ai"), "ai").otherwise("sinai"))
        .groupBy("fuente", *path_columns)
        .agg(total("leads").alias("leads"))
        .withColumn("path", F.array(F.lit(_ROOT), *path_columns))
    )
    return paths.groupBy("fuente").agg(
        total("leads").alias("total"), *map(_edge_weight, _EDGES)
    )


def source_flow_matrix(
    facts: DataFrame, clock: ReportClock, days: int = FLOW_DAYS
) -> DataFrame:
    """Return the flow matrix with sources ranked in report order."""
    return rank_sources(flow_matrix(facts, clock, days))


def flow_totals(matrix: DataFrame) -> DataFrame:
    """Return one row counting the active leads `called` and those `assigned` to a closer."""
    return matrix.agg(
        total("call").alias("called"),
        (total("call_cer") + total("chat_cer")).alias("assigned"),
    )


def flow_nodes(matrix: DataFrame) -> DataFrame:
    """Return the visible nodes for each matrix row. Non-count columns are passed through."""
    names = {_ROOT: F.col("fuente"), **_NODE_NAMES}
    values = _node_values()
    nodes = (
        {"node": node, "name": name, "value": values[node]}
        for node, name in names.items()
    )
    return _select_visible_elements(matrix, explode_rows(nodes))


def flow_edges(matrix: DataFrame) -> DataFrame:
    """Return the visible edges for each matrix row. Non-count columns are passed through.

    Both endpoints must be visible, which may not hold for an inconsistent published matrix.
    """
    nodes = _node_values()
    edges = explode_rows(
        {
            "src": src,
            "dst": dst,
            "value": F.when((nodes[src] > 0) & (nodes[dst] > 0), F.col(name)),
        }
        for name, (src, dst) in _EDGES.items()
    )
    return _select_visible_elements(matrix, edges)


@built_once
def _edge_weight(edge: str) -> Column:
    src, dst = _EDGES[edge]
    return total(
        "leads", F.array_contains("path", src) & F.array_contains("path", dst)
    ).alias(edge)


@built_once
def _node_values() -> dict[str, Column]:
    """Map the root to the source's total leads and other nodes to their summed incoming edges."""
    inflows = {
        node: reduce(
            F.try_add,
            (F.col(name) for name, edge in _EDGES.items() if edge.dst == node),
        )
        for node in _NODE_NAMES
    }
    return {_ROOT: F.col("total"), **inflows}


def _select_visible_elements(matrix: DataFrame, elements: Column) -> DataFrame:
    passthrough_columns = [name for name in matrix.columns if name not in FLOW_COUNTS]
    return (
        matrix.where(F.col("total") > 0)
        .select(*passthrough_columns, elements)
        .where(F.col("value") > 0)
    )

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import salted_join, materialize_narrow


def _symmetric_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate the edges, drop self-loops, materialize each edge once and return it in both directions."""
    canonical_df = edges_df.selectExpr(
        "greatest(doc_id, other) AS high", "least(doc_id, other) AS low"
    ).filter("low < high")
    both_directions = "inline(array(struct(high AS doc_id, low AS other), struct(low AS doc_id, high AS other)))"
    return materialize_narrow(canonical_df.distinct(), "links")[0].selectExpr(
        both_directions
    )


def _large_star(arcs: DataFrame) -> DataFrame:
    return arcs.filter("other > doc_id").selectExpr(
        "other AS doc_id", "lowest AS other"
    )


def _small_star(arcs: DataFrame) -> DataFrame:
    return arcs.filter("other < doc_id").selectExpr(
        "if(other = lowest, doc_id, other) AS doc_id", "lowest AS other"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to the minimum id in its connected component, returned as ``other``.

    The input is an edge list with columns ``doc_id`` and ``other``. The minimum node of each component gets no row.
    The edge count never increases, and the number of iterations is logarithmic in the length of the longest path.
    """
    steps = cycle([_large_star, _small_star])
    while True:
        arcs = _symmetric_edges(edges_df)
        nodes_df = arcs.groupBy("doc_id").agg(
            F.expr("least(min(other), doc_id) AS lowest"), F.expr("count(*) AS load")
        )
        nodes_df, metrics = materialize_narrow(
            nodes_df, "nodes", outside_stars="count_if(lowest < doc_id AND load > 1)"
        )
        if not metrics["outside_stars"]:
            return arcs.filter("other < doc_id")
        edges_df = next(steps)(
            salted_join(arcs, nodes_df, ["doc_id"], "other", loads=nodes_df)
        )

"""Merge linked groups of exact duplicates into near-duplicate groups using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearkin.llm.frames import salted_join
from nearkin.operators.graphs import component_labels
from nearkin.sources.workspace import materialize_as_table


def propagate_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Set `least` in each (node, least) row to its connected component's minimum, given (first_id, second_id) edges."""
    labelled = nodes.join(component_labels(edges), "node", "left")
    labelled = materialize_as_table(labelled.select("node", "least", "merged"))
    connected = labelled.filter("merged IS NOT NULL")
    isolated = labelled.filter("merged IS NULL")
    component_mins = connected.groupBy("merged").agg(F.min("least").alias("least"))
    return (
        salted_join(connected.drop("least"), component_mins, "merged")
        .unionByName(isolated)
        .drop("merged")
    )

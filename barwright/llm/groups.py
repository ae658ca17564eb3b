"""Group linked, deduplicated records into connected components identified by their smallest row id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from barwright.scale.components import connected_components
from barwright.scale.joins import lookup_join
from barwright.scale.scratch import materialize


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`: the smallest `first_id` in each node's connected component under `edges` (`node`, `other`).

    `nodes` has one row per `node`, representing all rows with identical content; `first_id` is their smallest id.
    """
    members = connected_components(edges)
    min_ids = materialize(
        members.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    labelled = lookup_join(members, min_ids, ["component"], spread=["node"]).drop(
        "component"
    )
    return nodes.join(labelled, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )

"""Connected communities of sellers and buyers.

Sellers and persons form a graph with a link for each delivered purchase. Its
components are named after their smallest seller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.components import components
from orderlake.operators.analytics import persons
from orderlake.operators.sales import delivered_pairs
from orderlake.sources.scratch import stored


def seller_person_edges(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (seller_id, customer_unique_id) links of delivered purchases."""
    pairs = delivered_pairs(orders, items, ("customer_id",)).where(F.col("seller_id").isNotNull())
    return pairs.join(persons(customers), "customer_id").select("seller_id", "customer_unique_id").distinct()


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(``side``, ``node``, ``label``) of every node of a bipartite edge list.

    ``side`` is 0 for ``left`` and 1 for ``right`` nodes; ``label`` is the
    smallest ``left`` id of the component, however long its chains are. ``left``
    ids are not NULL.

    A right node does no more than hold its left nodes together, so each of
    these is linked to the smallest one, and components are searched among left
    nodes alone. A right node with one neighbour adds no link.
    """
    first = F.min(left).over(Window.partitionBy(right)).alias("first")
    held = stored(edges.select(F.col(left).alias("node"), F.col(right).alias("other"), first).distinct(), "edges")
    links = held.where("node <> first").select("node", "first").distinct()
    linked = components(links, "node", "first").withColumnRenamed("node", "_node")
    lefts = held.select(F.lit(0).alias("side"), "node", F.col("node").alias("first")).distinct()
    rights = held.where("node = first").select(F.lit(1).alias("side"), F.col("other").alias("node"), "first")
    nodes = lefts.unionByName(rights).join(linked, F.col("first") == F.col("_node"), "left")
    return nodes.select("side", "node", F.coalesce("component", "first").alias("label"))


def seller_buyer_components(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per seller: its component (smallest seller id) and the component's seller and person counts."""
    nodes = bipartite_components(seller_person_edges(orders, items, customers), "seller_id", "customer_unique_id")
    sizes = nodes.groupBy("label").agg(
        F.count_if(F.col("side") == 0).alias("component_sellers"),
        F.count_if(F.col("side") == 1).alias("component_persons"),
    )
    return nodes.where("side = 0").join(sizes, "label").select(
        F.col("node").alias("seller_id"), F.col("label").alias("component"), "component_sellers", "component_persons"
    )

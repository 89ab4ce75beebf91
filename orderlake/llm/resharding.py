"""Moving a table to shards of new capacities with as few bytes as possible.

The driver sees the old shards as blocks of rows (a size class and a salt)
and solves a minimum-cost flow from old shards to new ones: staying costs
nothing, a move costs its bytes times ``cost``. Each old shard then hands over
rows in order of size, smallest first, so that its flows are met to within one
small row; a second round evens out what whole rows left over. Shards that gain
or lose rows are rewritten, all others keep their files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.scratch import stored

SALTS = 8
#: Size classes per doubling of the row size.
CLASSES = 8
ROUNDS = 3


def min_cost_flow(
    supply: dict[int, int], capacity: dict[int, int], cost: Callable[[int, int], float]
) -> dict[tuple[int, int], int]:
    """Bytes to send from each old to each new shard; successive cheapest paths.

    The capacities must hold the supplies.
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, free = dict(supply), dict(capacity)
    while any(left.values()):
        # Cheapest way from any shard with bytes left; an edge back takes flow away again.
        reach = {("old", i): (0.0, None) for i, n in left.items() if n}
        changed = True
        while changed:
            changed = False
            for (side, x), (spent, _) in list(reach.items()):
                steps = (
                    [(("new", j), cost(x, j)) for j in capacity]
                    if side == "old"
                    else [(("old", i), -cost(i, x)) for i in supply if flow[i, x]]
                )
                for node, price in steps:
                    if node not in reach or spent + price < reach[node][0] - 1e-9:
                        reach[node] = (spent + price, (side, x))
                        changed = True
        end = min((("new", j) for j, n in free.items() if n), key=lambda node: (reach[node][0], node[1]))
        path = [end]
        while (before := reach[path[-1]][1]) is not None:
            path.append(before)
        path.reverse()
        steps = list(zip(path, path[1:]))
        amount = min(
            left[path[0][1]], free[end[1]], *[flow[b[1], a[1]] for a, b in steps if a[0] == "new"] or [free[end[1]]]
        )
        for a, b in steps:
            if a[0] == "old":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        left[path[0][1]] -= amount
        free[end[1]] -= amount
    return {k: v for k, v in flow.items() if v}


def _assign(rows: DataFrame, capacity: dict[int, int], cost: Callable[[int, int], float]) -> tuple[DataFrame, int]:
    """``rows`` (``size``, ``shard``, ``unit``) with the shard that the flow gives each, and the bytes moved."""
    spark = rows.sparkSession
    size_class = F.floor(F.log2(F.col("size").cast("double")) * CLASSES).cast("int")
    salt = F.pmod(F.xxhash64("unit"), F.lit(SALTS)).cast("int")
    blocked = rows.withColumn("_class", size_class).withColumn("_salt", salt)
    blocks = blocked.groupBy("shard", "_class", "_salt").agg(F.sum("size").alias("bytes")).collect()
    supply: dict[int, int] = defaultdict(int)
    starts = []
    for b in sorted(blocks, key=lambda b: (b["shard"], b["_class"], b["_salt"])):
        starts.append((b["shard"], b["_class"], b["_salt"], supply[b["shard"]]))
        supply[b["shard"]] += b["bytes"]
    flow = min_cost_flow(dict(supply), capacity, cost)
    moved = sum(n for (i, j), n in flow.items() if i != j)
    if not moved:
        return rows, 0
    spans: dict[int, list] = {i: [] for i in supply}
    for i in supply:
        at = 0
        for j in sorted((j for a, j in flow if a == i), key=lambda j: (j == i, j)):  # what stays comes last
            spans[i].append((at, j))
            at += flow[i, j]
    starts_table = spark.createDataFrame(starts, "shard int, _class int, _salt int, _start long")
    spans_table = spark.createDataFrame(list(spans.items()), "shard int, _spans array<struct<start:long,shard:int>>")
    inside = Window.partitionBy("shard", "_class", "_salt").orderBy("size", "unit")
    middle = F.col("_start") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.ceil(F.col("size") / 2)
    placed = (
        blocked.join(F.broadcast(starts_table), ["shard", "_class", "_salt"])
        .withColumn("_at", middle)
        .join(F.broadcast(spans_table), "shard")
    )
    target = F.array_max(F.filter("_spans", lambda x: x["start"] <= F.col("_at")))["shard"]
    return placed.withColumn("shard", target).select(*rows.columns), moved


def rebalance(
    docs: DataFrame,
    old_shard: Column,
    n_shards: int,
    text: str = "text",
    cost: Callable[[int, int], float] = lambda old, new: float(old != new),
) -> DataFrame:
    """``docs`` in ``n_shards`` shards of nearly equal bytes, rewritten where a shard changes.

    Adds ``size`` (bytes of the text and one more; NULL counts as empty) and
    ``shard`` in place of columns of these names. Rows that are equal in id and text stay together. Each old
    shard below ``n_shards`` counts as the new one of that number.
    """
    unit = F.xxhash64("doc_id", text)
    sized = docs.withColumns({"size": F.octet_length(F.coalesce(text, F.lit(""))).cast("long") + 1, "_old": old_shard.cast("int")})
    sized = sized.withColumn("_unit", unit).drop("shard")
    units = sized.groupBy(F.col("_unit").alias("unit")).agg(F.min("_old").alias("old"), F.sum("size").alias("size"))
    rows = stored(units.withColumn("shard", F.col("old")), "shard-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    capacity = {j: total // n_shards + (j < total % n_shards) for j in range(n_shards)}
    for _ in range(ROUNDS):
        rows, moved = _assign(rows, capacity, cost)
        if not moved:
            break
        rows = stored(rows, "shard-sizes")
    changed = rows.where("shard <> old")
    affected = {r[0] for side in ("old", "shard") for r in changed.select(side).distinct().collect()}
    new = sized.drop("_old").join(rows.select(F.col("unit").alias("_unit"), "shard"), "_unit").drop("_unit")
    touched = F.col("shard").isin(*affected) if affected else F.lit(False)
    written = stored(new.where(touched), "shards", partition_by=["shard"])
    if len(affected) == n_shards:
        return written
    return written.unionByName(new.where(~touched))


def slots(rows: DataFrame, order: list[str], salts: int = 256) -> DataFrame:
    """``rows`` with ``slot``, numbering each shard from 0 without gaps."""
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    counts = salted.groupBy("shard", "_salt").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "_salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy("shard", "_salt").orderBy(*order)
    numbered = salted.withColumn("slot", F.row_number().over(inside).cast("long") - 1).join(firsts, ["shard", "_salt"])
    return numbered.withColumn("slot", F.col("slot") + F.col("_first")).drop("_salt", "_first")

"""A Merkle tree over a table, with a witness for every row.

Rows are leaves, in order within their group. Every ``ARITY`` neighbours become
their common digest until one is left, the group's root; the groups' roots, in
turn, are the leaves of the tree that gives the root of the table. The witness of
a row lists the digests beside its path, so that anyone with the root can check
the row without the others.

Leaves are appended one by one. A subtree stays open until its last sibling has
come; that completes the witnesses of all siblings by one level. A task appends
an aligned block of ``BLOCK`` leaves, and the roots of the blocks are then
appended in the same way, in blocks of their own, until every group has one.
Only digests are shuffled, and a witness is kept once for all leaves that share it.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.sources.scratch import stored

ARITY = 16
BLOCK_LEVELS = 3
BLOCK = ARITY**BLOCK_LEVELS
#: Digests left and right of the path, joined, on every level from the leaf up.
WITNESS = "array<struct<left:string,right:string>>"


def digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and its text; ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


class Subtree:
    """A node whose witness grows as the subtrees around it are completed."""

    __slots__ = ("above", "digest", "left", "right")

    def __init__(self, digest: str):
        self.digest, self.above = digest, None

    def witness(self) -> list[dict[str, str]]:
        node, found = self, []
        while node.above is not None:
            found.append({"left": node.left, "right": node.right})
            node = node.above
        return found


class Appender:
    """Appends leaves to a tree; ``open`` has the nodes of each level that still lack siblings."""

    def __init__(self):
        self.open: dict[int, list[Subtree]] = defaultdict(list)

    def append(self, digest: str) -> Subtree:
        leaf = Subtree(digest)
        self._add(leaf, 0)
        return leaf

    def _add(self, node: Subtree, level: int) -> None:
        self.open[level].append(node)
        if len(self.open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings = self.open.pop(level)
        digests = [s.digest for s in siblings]
        parent = Subtree(hashlib.sha256("".join(digests).encode()).hexdigest())
        for k, node in enumerate(siblings):
            node.left, node.right, node.above = "".join(digests[:k]), "".join(digests[k + 1 :]), parent
        self._add(parent, level + 1)

    def finish(self, levels: int) -> str:
        """The root after ``levels`` levels; the last subtree of each may have fewer siblings."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0].digest


def levels(leaves: int) -> int:
    """How many times neighbours are joined until one node is left."""
    found = 0
    while leaves > 1:
        leaves, found = -(-leaves // ARITY), found + 1
    return found


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``_at``, the place in its ``_group`` by ``order``, and ``_n``, the size of the group."""
    ranged = rows.repartitionByRange("_group", *order).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "leaves")
    of_group = Window.partitionBy("_group")
    before = of_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = ranged.groupBy("_group", "_range").agg(F.count(F.lit(1)).alias("_count")).select(
        "_group", "_range", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_first"), F.sum("_count").over(of_group).alias("_n")
    )
    place = F.row_number().over(Window.partitionBy("_group", "_range").orderBy(*order)) - 1
    placed = ranged.withColumn("_place", place).join(firsts, ["_group", "_range"])
    return placed.select(*rows.columns, (F.col("_first") + F.col("_place")).alias("_at"), "_n")


def climb(nodes: DataFrame, above_groups=None) -> DataFrame:
    """``nodes`` with ``witness`` and ``top``, the root of their group.

    ``nodes`` has ``digest``, ``_group``, ``_at`` and ``_n``. ``above_groups`` may
    lengthen the witnesses of whole blocks before their nodes get them.
    """
    members = StructType([nodes.schema[c] for c in nodes.columns if c not in ("_group", "_n")])
    schema = StructType.fromDDL(
        f"_group string, _n long, _block long, _run int, members array<{members.simpleString()}>, above {WITNESS}, top string"
    )
    arrow = to_arrow_schema(schema)

    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("_at").combine_chunks()
        n = table.column("_n")[0].as_py()
        tree = Appender()
        leaves = [tree.append(d) for d in table.column("digest").to_pylist()]
        top = tree.finish(BLOCK_LEVELS if n > BLOCK else levels(n))
        first = leaves[::ARITY]
        runs = len(first)
        rows = pa.StructArray.from_arrays([table.column(c).combine_chunks() for c in members.names], names=members.names)
        offsets = pa.array(np.minimum(np.arange(runs + 1) * ARITY, len(leaves)), pa.int32())
        columns = [
            [table.column("_group")[0].as_py()] * runs,
            [n] * runs,
            [table.column("_at")[0].as_py() // BLOCK] * runs,
            list(range(runs)),
            pa.ListArray.from_arrays(offsets, rows),
            [leaf.above.witness() if leaf.above else [] for leaf in first],
            [top] * runs,
        ]
        made = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)]
        return pa.Table.from_arrays([c.cast(f.type) for c, f in zip(made, arrow)], schema=arrow)

    block = F.floor(F.col("_at") / BLOCK)
    runs = stored(nodes.groupBy("_group", block.alias("_block")).applyInArrow(grow, schema), "runs")
    blocks = runs.where("_run = 0").select(
        "_group", F.col("_block").alias("_at"), F.ceil(F.col("_n") / BLOCK).alias("_n"), F.col("top").alias("digest")
    )
    if blocks.where("_n > 1").isEmpty():
        blocks = blocks.select("_group", "_at", F.array().cast(WITNESS).alias("witness"), F.col("digest").alias("top"))
    else:
        blocks = climb(blocks).select("_group", "_at", "witness", "top")
    if above_groups is not None:
        blocks = above_groups(blocks)
    blocks = blocks.withColumnsRenamed({"_at": "_block", "witness": "_higher"})
    found = runs.drop("top").join(blocks, ["_group", "_block"]).select("*", F.posexplode("members").alias("_k", "_member"))
    digests = F.col("members.digest")
    siblings = F.struct(
        F.array_join(F.slice(digests, F.lit(1), F.col("_k")), "").alias("left"),
        F.array_join(F.slice(digests, F.col("_k") + 2, F.lit(ARITY)), "").alias("right"),
    )
    own = F.when(F.col("_n") > 1, F.array(siblings)).otherwise(F.array().cast(WITNESS))
    more = [c for c in blocks.columns if c not in ("_group", "_block", "_higher")]
    return found.select("_group", "_member.*", F.concat(own, "above", "_higher").alias("witness"), *more)


def manifest(leaves: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (of its group), ``root`` and ``witness``.

    Groups are ordered by the bytes of their text, NULL first, and so are rows
    by the columns ``order``; rows equal in these, by their digest ``leaf``.
    Repeated rows are leaves of their own. An empty table has no rows and no
    root. Columns named ``subroot``, ``root`` or ``witness`` are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    rows = leaves.select(
        F.struct(*kept).alias("_row"),
        F.col(leaf).alias("digest"),
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("_group"),
        *[F.col(c).alias(f"_order{k}") for k, c in enumerate(order)],
        F.monotonically_increasing_id().alias("_source_row"),
    )
    # Stored once, so that texts are hashed once and equal rows keep their order.
    by = [*[f"_order{k}" for k in range(len(order))], "digest", "_source_row"]
    places = numbered(stored(rows, "digests"), by).select("_row", "digest", "_group", "_at", "_n")

    def to_the_root(blocks: DataFrame) -> DataFrame:
        blocks = stored(blocks, "blocks")
        roots = blocks.where("_at = 0").select(F.lit("").alias("_group"), F.col("_group").alias("_name"), F.col("top").alias("digest"))
        higher = climb(numbered(roots, ["_name"])).select(
            F.col("_name").alias("_group"), F.col("witness").alias("_to_root"), F.col("top").alias("root")
        )
        return blocks.join(higher, "_group").select(
            "_group", "_at", F.concat("witness", "_to_root").alias("witness"), F.col("top").alias("subroot"), "root"
        )

    return climb(places, to_the_root).select("_row.*", "subroot", "root", "witness")


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all digests of a witness, level by level."""
    return F.sha2(F.array_join(F.transform(witness, lambda w: F.concat(w["left"], w["right"])), ""), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda below, w: F.sha2(F.concat(w["left"], below, w["right"]), 256))

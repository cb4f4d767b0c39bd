"""A Merkle manifest of a table: one root hash for all rows, and a proof for every row.

The rows of each group (say, a source) form a tree in the order of their ids, and the groups'
roots form a tree of their own. Trees are built in blocks of neighbouring nodes, each some levels
high: a block's top is a node of the next blocks, so a tree of billions of rows needs three passes.
No task holds more than a block of a group's nodes. A row's proof is read off its own
block and continued with that of the block's top, and never leaves the task that makes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.ordering import number_rows
from shelfspark.llm.skew import spread_join
from shelfspark.session import checkpoint_dir

#: One step from a node to its parent: the joined hashes of the siblings before it and after it.
STEPS = "array<struct<before: string, after: string>>"
#: A block has at most this many nodes, and at least one run of siblings.
BLOCK = 4096


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value written so that no two rows read the same: its length in bytes, a colon and itself; '-' for null."""
    text = value.cast("string")
    return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def row_hash(columns: Sequence[Column]) -> Column:
    return digest(*map(field, columns))


def fold(start: Column, steps: Column) -> Column:
    """The root that follows from a node's hash and its proof."""
    return F.aggregate(steps, start, lambda node, step: digest(step["before"], node, step["after"]))


def proof_text(steps: Column) -> Column:
    """All hashes of a proof, joined from the lowest level to the root."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")


def _height(arity: int) -> int:
    """The number of levels in a block."""
    height = 1
    while arity ** (height + 1) <= BLOCK:
        height += 1
    return height


def _parents(hashes: Column, arity: int) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.size(hashes) / arity).cast("int") - 1)
    return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(hashes, run * arity + 1, F.lit(arity)), ""), 256))


def _blocks(nodes: DataFrame, arity: int, *columns: str) -> DataFrame:
    """One row per block of `nodes` (tree, index from 0, size of the tree, hash): its hashes level by level, as level0 to its top.

    `nodes` lists the block's nodes in order, with their hashes and the further `columns`.
    """
    height = _height(arity)
    block = F.expr(f"index div {arity ** height}L").alias("block")
    blocks = (nodes.groupBy("tree", block, "size").agg(F.sort_array(F.collect_list(F.struct("index", "hash", *columns))).alias("nodes"))
              .withColumn("level0", F.col("nodes.hash")))
    for level in range(height):
        below = F.col(f"level{level}")
        # A tree ends at its root; in a larger tree, even a node without siblings has a parent.
        blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("size") > arity ** level, _parents(below, arity)).otherwise(below))
    return blocks


def _steps(index: Column, arity: int) -> Column:
    """The way from a node, by its place in its block, to the block's top."""
    steps = []
    for level in range(_height(arity)):
        hashes, at = F.col(f"level{level}"), F.floor(index / arity ** level).cast("int")
        slot = at % arity
        step = F.struct(F.array_join(F.slice(hashes, at - slot + 1, slot), "").alias("before"),
                        F.array_join(F.slice(hashes, at + 2, arity - 1 - slot), "").alias("after"))
        steps.append(F.when(F.col("size") > arity ** level, F.array(step)).otherwise(F.array().cast(STEPS)))
    return F.concat(*steps)


def grow(nodes: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Build all trees of `nodes` (tree, index from 0, size of the tree, hash).

    Returns (tree, block, above) with the way from the top of every block to its tree's root, and (tree, hash) of every root.
    """
    width = arity ** _height(arity)
    tops = _blocks(nodes, arity).select("tree", F.col("block").alias("index"), F.ceil(F.col("size") / width).alias("size"),
                                        F.col(f"level{_height(arity)}")[0].alias("hash")).checkpoint()
    roots, rest = tops.where("size = 1").select("tree", "hash"), tops.where("size > 1")
    ways = tops.where("size = 1").select("tree", F.col("index").alias("block"), F.array().cast(STEPS).alias("above"))
    if rest.isEmpty():
        return ways, roots
    higher, higher_roots = grow(rest, arity)
    return ways.unionByName(prove(rest, higher, arity).select("tree", F.col("index").alias("block"), F.col("steps").alias("above"))), \
        roots.unionByName(higher_roots)


def prove(nodes: DataFrame, ways: DataFrame, arity: int, *columns: str) -> DataFrame:
    """Every node with its tree, index, hash and further `columns`, the `steps` to its tree's root, and what else `ways` has per block."""
    width = arity ** _height(arity)
    further = [name for name in ways.columns if name not in ("tree", "block", "above")]
    blocks = _blocks(nodes, arity, *columns).join(ways, ["tree", "block"])
    proven = F.transform("nodes", lambda node: F.struct(
        node.alias("node"), F.concat(_steps(node["index"] % width, arity), F.col("above")).alias("steps")))
    return (blocks.select("tree", *further, F.explode(proven).alias("proven"))
            .select("tree", *further, "proven.node.*", "proven.steps"))


def build(rows: DataFrame, columns: Sequence[str], group: str = "source", order: str = "doc_id", arity: int = 3,
          keep: dict[str, Column] | None = None) -> DataFrame:
    """The manifest of `rows`: for each, its `leaf` hash over `columns`, `subroot`, `root` and `steps`.

    Groups are ordered by their value and rows by `order`, nulls first; rows with the same
    `order` are ordered by their hash, so equal rows may swap places without changing a hash.
    `arity` nodes have one parent; the last of a level may have fewer children, and a lone node is
    its tree's root. `keep` names further results, computed from each row. The input's own columns other than
    `order` are not carried along, so they can't clash. An empty table gives an empty manifest.
    """
    checkpoint_dir(rows.sparkSession)
    kept = keep or {}
    base = rows.select(rows[order].alias("_order"), rows[group].alias("_group"), field(rows[group]).alias("_key"),
                       row_hash([rows[c] for c in columns]).alias("hash"), *(c.alias(f"_keep_{name}") for name, c in kept.items()))
    numbered = number_rows(base.checkpoint(), [F.col("_group").asc_nulls_first(), F.col("_order").asc_nulls_first(), F.col("hash")],
                           "_number")
    groups = numbered.groupBy("_key").agg(F.min("_number").alias("tree"), F.count("_number").alias("size"))
    leaves = (spread_join(numbered, groups, "_key", by="_number").withColumn("index", F.col("_number") - F.col("tree"))
              .drop("_key", "_group", "_number").checkpoint())
    ways, roots = grow(leaves.select("tree", "index", "size", "hash"), arity)

    # A group's tree is named by the number of its first row, so trees are in the order of the groups.
    tops = number_rows(roots, [F.col("tree")], "_place").checkpoint()
    upper = tops.select(F.lit(0).cast("bigint").alias("tree"), (F.col("_place") - 1).alias("index"),
                        F.lit(tops.count()).cast("bigint").alias("size"), "hash", F.col("tree").alias("group_tree"))
    upper_ways, root = grow(upper.drop("group_tree"), arity)
    subroots = (prove(upper, upper_ways, arity, "group_tree").crossJoin(F.broadcast(root.select(F.col("hash").alias("root"))))
                .select(F.col("group_tree").alias("tree"), F.col("hash").alias("subroot"), "root", F.col("steps").alias("_upper")))
    ways = (spread_join(ways, subroots, "tree", by="block")
            .select("tree", "block", "subroot", "root", F.concat("above", "_upper").alias("above")).checkpoint())
    return prove(leaves, ways, arity, "_order", *(f"_keep_{name}" for name in kept)).select(
        F.col("_order").alias(order), F.col("hash").alias("leaf"), "subroot", "root", "steps",
        *(F.col(f"_keep_{name}").alias(name) for name in kept))

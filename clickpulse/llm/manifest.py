"""Merkle manifest of a table: one digest for all rows, and for each row the proof that it belongs to it.

Every group of rows (say, a source) is a tree of its own, and the groups' roots
are the leaves of one more tree.  A node is labelled with the interval of leaf
ranks that it covers, ``lo`` to ``hi``.  Nodes are built and stored in blocks of
``BAND`` levels.  A node finds its ancestors by a containment join: on each
level the intervals have equal widths, so the one that holds a rank is found by
division.  What a parent's interval covers beyond the node's own are its siblings.

A block has at most ``FANOUT ** BAND`` nodes side by side, so that a group with
a third of all rows is spread over as many tasks as its size needs.
Equal rows are leaves of their own.  An empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.batches import quoted
from clickpulse.llm.components import stored

FANOUT = 3
BAND = 4
_STEPS = "array<struct<left:binary,right:binary>>"


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or ``-`` where it is null."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _over(digests: Column) -> Column:
    """Digest over the hexadecimal texts of digests in a row."""
    return F.unhex(F.sha2(hex_text(digests).cast("binary"), 256))


def _joined(nodes: Column) -> Column:
    return F.aggregate(nodes, F.lit(b""), lambda joined, n: F.concat(joined, n["digest"]))


def _parent(run: Column) -> Column:
    ends = run[0]["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi")
    return F.struct(*ends, _over(_joined(run)).alias("digest"))


def _ranked(leaves: DataFrame) -> DataFrame:
    """Leaves with their interval (``lo``, ``hi``) in the order of their tree, and the tree's ``size``.

    Leaves are cut into ordered slices; a table of slice sizes says how many
    leaves of a tree stand in earlier ones.
    """
    sliced = leaves.repartitionByRange("tree", "place", "digest").withColumn("slice", F.spark_partition_id())
    sliced = stored(sliced, "manifest-slices")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("tree", "slice").agg(F.count(F.lit(1)).alias("n")).select(
        "tree", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("size")
    )
    here = F.row_number().over(Window.partitionBy("tree", "slice").orderBy("place", "digest"))
    ranked = sliced.withColumn("hi", here).join(sizes, ["tree", "slice"]).withColumn("hi", F.col("before") + F.col("hi"))
    return stored(ranked.withColumn("lo", F.col("hi") - 1).drop("slice", "before", "place"), "manifest-ranks")


def _block_number(level: int) -> Column:
    """Which interval of the block level above ``level`` holds a node."""
    return F.expr(f"lo div {FANOUT ** (level + BAND)}")


def _blocks(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes of ``level`` and the levels above in blocks: ``n0`` to ``n3``, and the block's own ``digest``.

    A tree ends at the level where one node is left; its blocks hand that node on.
    """
    blocks = nodes.groupBy("tree", "size", _block_number(level).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("n0")
    )
    for k in range(BAND):
        below = F.col(f"n{k}")
        firsts = F.sequence(F.lit(1), F.size(below), F.lit(FANOUT))
        above = F.transform(F.transform(firsts, lambda i: F.slice(below, i, F.lit(FANOUT))), _parent)
        blocks = blocks.withColumn(f"n{k + 1}", F.when(F.col("size") > FANOUT ** (level + k), above).otherwise(below))
    top = F.col(f"n{BAND}")[0]
    return blocks.select(
        "tree", "size", "block", *[f"n{k}" for k in range(BAND)], top["lo"].alias("lo"), top["hi"].alias("hi"), top["digest"].alias("digest")
    )


def _siblings(level: int, k: int) -> Column:
    """Digests left and right of the node of a level that holds ``lo``, within its parent's interval."""
    width = FANOUT ** (level + k + 1)
    lo = F.col("lo")
    first = lo - lo % width
    left = F.filter(f"inside.n{k}", lambda n: (n["lo"] >= first) & (n["hi"] <= lo))
    right = F.filter(f"inside.n{k}", lambda n: (n["lo"] > lo) & (n["hi"] <= first + width))
    step = F.struct(_joined(left).alias("left"), _joined(right).alias("right"))
    return F.when(F.col("size") > FANOUT ** (level + k), step)


def _with_steps(nodes: DataFrame, blocks: DataFrame, level: int) -> DataFrame:
    """Nodes with the ``steps`` from each up to the root: first within its block, then those of the block."""
    inside = F.struct(*[f"n{k}" for k in range(BAND)]).alias("inside")
    holders = blocks.select("tree", F.col("block").alias("holder"), inside, "subroot", F.col("steps").alias("above"))
    held = nodes.withColumn("holder", _block_number(level)).join(holders, ["tree", "holder"])
    steps = F.array_compact(F.array(*[_siblings(level, k) for k in range(BAND)]))
    return held.select(*nodes.columns, "subroot", F.concat(steps, "above").alias("steps"))


def _bands(leaves: DataFrame) -> list[DataFrame]:
    """The stored blocks of all levels; the last has one block for each tree."""
    most = leaves.agg(F.max("size")).first()[0] or 0
    bands = [stored(_blocks(leaves, 0), "manifest-nodes")]
    while FANOUT ** (BAND * len(bands)) < most:
        nodes = bands[-1].select("tree", "size", "lo", "hi", "digest")
        bands.append(stored(_blocks(nodes, BAND * len(bands)), "manifest-nodes"))
    return bands


def _climb(leaves: DataFrame, bands: list[DataFrame], above: DataFrame) -> DataFrame:
    """Leaves with their ``steps``; ``above`` holds (tree, subroot, steps) from each tree's root on."""
    holders = bands[-1].join(above, "tree")
    for i in range(len(bands) - 1, 0, -1):
        holders = _with_steps(bands[i - 1], holders, BAND * i)
    return _with_steps(leaves, holders, 0)


def dataset_manifest(
    rows: DataFrame, columns: list[str], order_by: list[str], group_by: str, keep: dict[str, Column]
) -> DataFrame:
    """The ``keep`` values of each row, ``leaf``, ``subroot`` (its group's root), ``root`` and ``steps``.

    ``leaf`` covers the ``columns``, in this order.  Groups are ordered by their
    UTF-8 bytes, null first.  ``steps`` holds the digests left and right of the
    path at each level from leaf to root: see ``folded_root`` and ``proof_digest``.
    """
    group = F.col(quoted(group_by)).cast("string")
    leaves = stored(rows.select(
        F.coalesce(F.concat(F.lit("+"), group), F.lit("")).alias("tree"),
        F.struct(*[F.col(quoted(c)) for c in order_by]).alias("place"),
        row_digest([F.col(quoted(c)) for c in columns]).alias("digest"),
        F.struct(*[value.alias(name) for name, value in keep.items()]).alias("kept"),
    ), "manifest-leaves")
    leaves = _ranked(leaves)
    bands = _bands(leaves)
    trees = _ranked(bands[-1].select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.col("tree").alias("of")))
    top = _bands(trees)
    root = top[-1].select("digest").first()
    none = F.array().cast(_STEPS).alias("steps")
    roots = _climb(trees, top, top[-1].select("tree", F.col("digest").alias("subroot"), none))
    above = stored(roots.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "steps"), "manifest-roots")
    out = _climb(leaves, bands, above)
    return out.select(
        *[F.col("kept")[name].alias(name) for name in keep], F.col("digest").alias("leaf"), "subroot",
        F.lit(root[0] if root else None).cast("binary").alias("root"), "steps",
    )


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its steps; another one than before shows a changed row."""
    return F.aggregate(steps, leaf, lambda now, s: _over(F.concat(s["left"], now, s["right"])))


def proof_digest(steps: Column) -> Column:
    """Digest over all siblings on the way to the root."""
    return _over(F.aggregate(steps, F.lit(b""), lambda joined, s: F.concat(joined, s["left"], s["right"])))

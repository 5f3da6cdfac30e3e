"""A Merkle manifest of a dataset, whose proofs let one row be checked without the others.

The nodes of a tree are hashed in runs of ``FANOUT`` until one node is left. Rows are placed in
partitions of ``LEAVES`` neighbours, aligned so that each partition is a whole subtree. Upper
proofs come from a butterfly exchange: round by round, aligned groups of ``PARTNERS`` partitions
swap the roots that they know, and each of them hashes the common ancestors itself. After the last
round every partition knows its path to the root, so nothing is sent back down the tree. Only the
rows' hashes travel, never their texts, and no task holds more than one partition or group.

Every tree (say, each language) gives a root, and the same method builds one tree over those roots.

Defined results: a tree of one row has that row's leaf as its root; an empty table has no proofs;
NULL ids come first; rows that repeat an id are leaves of their own, ordered by their hashes.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.operators.series import number_within_groups
from marketmill.session import materialized, ship_package

FANOUT = 2
#: Leaves of a partition, and partitions of a swapping group.
LEAVES = FANOUT**9
PARTNERS = FANOUT**5

STEPS = "array<struct<before:string,after:string>>"
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_hash(*columns: Column) -> Column:
    """Hash of the values of a row; their byte counts keep neighbouring values apart."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def proof_hash(steps: Column) -> Column:
    """Hash of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` and the siblings of its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def climb(nodes: list[str], levels: int) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """Hash ``nodes`` upwards ``levels`` times; also each level's siblings before and after a node."""
    siblings = []
    for _ in range(levels):
        runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        siblings.append((
            ["".join(run[:k]) for run in runs for k in range(len(run))],
            ["".join(run[k + 1 :]) for run in runs for k in range(len(run))],
        ))
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], siblings


def _paths(siblings, count: int, more: list[dict]) -> pa.Array:
    """The proof of each of ``count`` nodes: its siblings at every level, then the steps ``more``."""
    height = len(siblings) + len(more)
    columns = []
    for side, name in enumerate(("before", "after")):
        texts, first, places = [], 0, np.zeros((count, height), np.int64)
        for level, found in enumerate(siblings):
            places[:, level] = first + np.arange(count) // FANOUT**level
            texts += found[side]
            first = len(texts)
        places[:, len(siblings) :] = first + np.arange(len(more))
        texts += [step[name] for step in more]
        columns.append(pa.array(texts, pa.string()).take(pa.array(places.ravel())))
    steps = pa.StructArray.from_arrays(columns, fields=list(_STEP))
    return pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * height, pa.int32()), steps)


def _levels(nodes: int, most: int) -> int:
    """Levels that ``nodes`` nodes still need, up to those of a full group of ``most``."""
    height, width = 0, 1
    while width < min(nodes, most):
        height, width = height + 1, width * FANOUT
    return height


def _partition_root(part: pa.Table, size: int) -> pa.Table:
    part = part.sort_by("seq")
    root, _ = climb(part["leaf"].to_pylist(), _levels(part["leaves"][0].as_py(), size))
    parts = -(-part["leaves"][0].as_py() // size)
    return pa.table({"tree": part["tree"][:1], "part": part["part"][:1], "parts": [parts], "root": [root]})


def _swap(group: pa.Table, partners: int) -> pa.Table:
    """Hash the roots that a group's partitions sent; each one's new root and longer proof."""
    group = group.sort_by("turn")
    root, siblings = climb(group["root"].to_pylist(), _levels(group["subtrees"][0].as_py(), partners))
    steps = _paths(siblings, len(group), [])
    own = np.flatnonzero(group["own"].to_numpy())
    longer = [old + new for old, new in zip(group["steps"].take(own).to_pylist(), steps.take(own).to_pylist(), strict=True)]
    return pa.table({
        "tree": group["tree"].take(own), "part": group["part"].take(own), "parts": group["parts"].take(own),
        "root": pa.array([root] * len(own), pa.string()), "steps": pa.array(longer, pa.list_(_STEP)),
    })


def _exchange(partitions: DataFrame, most: int, partners: int) -> DataFrame:
    """Every partition's path to the root of its tree, where no tree has over ``most`` partitions.

    In a round, the partners of a partition are those at its own place in the neighbouring
    subtrees. The last subtree can be smaller than the others; its partitions then also stand in
    for the places that it lacks.
    """
    known = partitions.withColumn("steps", F.array().cast(STEPS))
    width = 1
    while width < most:
        subtree, place = F.floor(F.col("part") / width), F.col("part") % width
        present = F.least(F.lit(width), F.col("parts") - subtree * width)
        stands_in = (present < width) & (subtree % partners > 0)
        places = F.when(stands_in, F.sequence(place, F.lit(width - 1).cast("long"), present)).otherwise(F.array(place))
        sent = known.select(
            "*", place.alias("home"), F.floor(subtree / partners).alias("group"), (subtree % partners).alias("turn"),
            F.ceil(F.col("parts") / width).alias("subtrees"), F.explode(places).alias("place"),
        ).withColumn("own", F.col("place") == F.col("home"))
        swapped = sent.groupBy("tree", "group", "place").applyInArrow(
            lambda group: _swap(group, partners), f"tree string, part long, parts long, root string, steps {STEPS}"
        )
        known = materialized(swapped, "known-roots")
        width *= partners
    return known


def _trees(rows: DataFrame, order: str, keep: list[str], size: int, partners: int) -> tuple[DataFrame, DataFrame]:
    """The placed rows of each ``tree``, and every partition's root and path to it."""
    placed = number_within_groups(rows.select("tree", "leaf", order, *keep), ["tree"], [order, "leaf"])
    leaves = materialized(placed.groupBy("tree").agg(F.count(F.lit(1)).alias("leaves")), "tree-sizes")
    placed = placed.join(leaves, "tree").withColumn("part", F.floor((F.col("seq") - 1) / size))
    placed = materialized(placed, "placed-leaves")
    partitions = placed.select("tree", "part", "seq", "leaves", "leaf").groupBy("tree", "part").applyInArrow(
        lambda part: _partition_root(part, size), "tree string, part long, parts long, root string"
    )
    partitions = materialized(partitions, "partition-roots")
    return placed, _exchange(partitions, partitions.agg(F.max("parts")).first()[0] or 0, partners)


def _prove(part: pa.Table, path: pa.Table, keep: list[str], size: int) -> pa.Table:
    """The proofs of a partition's rows: its own levels, then the path that the partition knows."""
    part = part.sort_by("seq")
    _, siblings = climb(part["leaf"].to_pylist(), _levels(part["leaves"][0].as_py(), size))
    count = len(part)
    same = {name: pa.repeat(path[name][0], count) for name in ("subroot", "root")}
    proofs = _paths(siblings, count, path["steps"][0].as_py())
    return pa.table({**{name: part[name] for name in [*keep, "leaf"]}, **same, "proof": proofs})


def _with_proofs(placed: DataFrame, known: DataFrame, keep: list[str], size: int) -> DataFrame:
    """``keep``, ``leaf, subroot, root, proof`` of the placed rows, from what their partitions know."""
    rows = placed.select("tree", "part", "seq", "leaves", "leaf", *keep)
    known = known.select("tree", "part", "subroot", "root", "steps")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keep, "leaf").schema.fields)
    return rows.groupBy("tree", "part").cogroup(known.groupBy("tree", "part")).applyInArrow(
        lambda part, path: _prove(part, path, keep, size), f"{fields}, subroot string, root string, proof {STEPS}"
    )


def prove(rows: DataFrame, tree: str, order: str, keep: list[str], size: int = LEAVES, partners: int = PARTNERS) -> DataFrame:
    """``keep``, ``leaf, subroot, root, proof`` of each row.

    ``rows`` has a ``leaf`` hash; ``tree`` names the column that splits it into trees (NULL is a
    tree of its own) and ``order`` the one that sorts their leaves. ``subroot`` is the root of the
    row's tree and ``root`` that of all trees, in the order of ``tree``, NULL first. ``size`` and
    ``partners`` are powers of ``FANOUT``; they change how the work is dealt, not the proofs.
    """
    ship_package(rows.sparkSession)
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    rows = rows.select(name.alias("tree"), "leaf", *dict.fromkeys([order, *keep]))
    placed, paths = _trees(rows, order, [c for c in keep if c != order], size, partners)
    subroots = paths.where("part = 0").select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("root").alias("leaf"))
    tops, upper = _trees(subroots, "member", [], size, partners)
    tops = _with_proofs(tops, upper.withColumn("subroot", F.col("root")), ["member"], size)
    tops = materialized(tops.select(F.col("member").alias("tree"), "root", F.col("proof").alias("higher")), "tree-proofs")
    known = paths.withColumnRenamed("root", "subroot").join(tops, "tree").withColumn("steps", F.concat("steps", "higher"))
    return _with_proofs(placed, known, keep, size)

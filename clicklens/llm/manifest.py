"""Merkle trees over tables: a hash of every row, roots, and proofs that rows are unchanged.

The rows of each group are leaves in the order of their ids. Runs of ``fan_out``
nodes are hashed into their parents until one node is left. A level of up to
``fan_out ** BLOCK_LEVELS`` neighbouring nodes is one string of hexadecimal
digests, so parents are hashes of substrings of fixed width, and the siblings of
a node are the substrings on either side of it within its run. The roots of such
blocks are the nodes of the next, much shorter table, up to the root of a group;
the groups' roots are hashed into the root of the table in the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklens.session import new_run_dir

#: Levels that are hashed within one block.
BLOCK_LEVELS = 7
#: Characters of a SHA-256 digest.
_WIDTH = 64


def row_hash(*values: Column) -> Column:
    """SHA-256 of the values: each is ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _placed(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """The nodes of every ``tree`` with their ``place`` from 0 in the given order, and the tree's ``size``.

    Nodes are dealt out by ranges of the order and numbered within their range;
    what comes before a range is added up from one row per range and tree. So
    neither a large tree nor a node that repeats is ever sorted in one task.
    """
    ranged = nodes.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("tree", *order, "row").sortWithinPartitions("tree", *order, "row")
    # The new number holds the range in its upper bits and counts up within it.
    numbered = _store(ranged.withColumn("row", F.monotonically_increasing_id()).withColumn("range", F.shiftright("row", 33)), path)
    ranges = numbered.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        F.col("tree").alias("of_tree"), F.col("range").alias("of_range"),
        (F.coalesce(F.sum("n").over(so_far), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    found = numbered.join(starts, (F.col("range") == F.col("of_range")) & F.col("tree").eqNullSafe(F.col("of_tree")))
    return found.withColumn("place", F.col("row") + F.col("shift")).drop("row", "range", "of_range", "of_tree", "shift")


def _parents(level: Column, fan_out: int) -> Column:
    """The next level: the hash of every run of ``fan_out`` digests; the last may be shorter."""
    run = fan_out * _WIDTH
    starts = F.sequence(F.lit(1), F.length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda at: F.sha2(F.substring(level, at, F.lit(run)), 256)), "")


def _blocks(nodes: DataFrame, carried: list[str], fan_out: int, path: str) -> DataFrame:
    """One row per block of neighbouring nodes: ``levels`` of digests up to the block's own root, and what its nodes carry.

    A tree of one block ends at its root; blocks of larger trees go up all
    levels, so that their roots are on the same one.
    """
    per_block = fan_out**BLOCK_LEVELS
    member = F.struct("place", "hash", *[c for c in carried if c != "hash"])
    block = F.floor(F.col("place") / per_block).alias("block")
    rows = nodes.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list(member)).alias("members"))
    first = F.array(F.array_join(F.transform("members", lambda m: m["hash"]), ""))

    def up(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        done = (F.col("size") <= per_block) & (F.length(top) == _WIDTH)
        return F.when(done, levels).otherwise(F.concat(levels, F.array(_parents(top, fan_out))))

    levels = F.aggregate(F.sequence(F.lit(1), F.lit(BLOCK_LEVELS)), first, up)
    kept = F.transform("members", lambda m: F.struct(m["place"].alias("place"), *[m[c].alias(c) for c in carried]))
    return _store(rows.select("tree", "size", "block", levels.alias("levels"), kept.alias("members")), path)


def _path(levels: Column, place: Column, fan_out: int) -> Column:
    """The siblings left and right of a node and of those above it, for all levels of its block but the last."""
    within = F.pmod(place, F.lit(fan_out**BLOCK_LEVELS))
    powers = F.array(*[F.lit(fan_out**k).cast("long") for k in range(BLOCK_LEVELS)])

    def siblings(level: Column, height: Column) -> Column:
        node = F.floor(within / F.element_at(powers, height + 1))
        aside = F.pmod(node, F.lit(fan_out))
        left, after = F.substring(level, ((node - aside) * _WIDTH + 1).cast("int"), (aside * _WIDTH).cast("int")), (node + 1) * _WIDTH + 1
        return F.struct(left.alias("left"), F.substring(level, after.cast("int"), ((fan_out - 1 - aside) * _WIDTH).cast("int")).alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), siblings)


def _climb(nodes: DataFrame, carried: list[str], fan_out: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all floors from the lowest up, and the ``root`` of every tree."""
    per_block = fan_out**BLOCK_LEVELS
    floors = [_blocks(nodes, carried, fan_out, f"{folder}/0")]
    while not (larger := floors[-1].where(F.col("size") > per_block)).isEmpty():
        tops = larger.select("tree", F.ceil(F.col("size") / per_block).alias("size"), F.col("block").alias("place"), F.element_at("levels", -1).alias("hash"))
        floors.append(_blocks(tops, [], fan_out, f"{folder}/{len(floors)}"))
    ends = [floor.where(F.col("size") <= per_block).select("tree", F.element_at("levels", -1).alias("root")) for floor in floors]
    return floors, reduce(DataFrame.unionByName, ends)


def _descend(floors: list[DataFrame], crowns: DataFrame, fan_out: int, folder: str) -> DataFrame:
    """The lowest blocks with the ``path`` from their own root up, and what ``crowns`` says of their tree.

    Crowns have ``path``, the siblings above a tree's root, and meet one row for
    each tree. From there on rows are joined by block, so large trees are spread out.
    """
    told = [c for c in crowns.columns if c not in ("tree", "path")]
    found = None
    for number, floor in reversed(list(enumerate(floors))):
        ends = floor.where(F.col("size") <= fan_out**BLOCK_LEVELS).select("tree", "block").alias("e")
        whole = ends.join(crowns.alias("c"), F.col("e.tree").eqNullSafe(F.col("c.tree"))).select("e.tree", "block", "path", *told)
        if found is not None:
            # Each node of the floor above is a block of this one.
            upper = floors[number + 1].select("tree", "block", "levels", F.explode("members.place").alias("place"))
            path = F.concat(_path(F.col("levels"), F.col("place"), fan_out), "path").alias("path")
            whole = whole.unionByName(_met(upper, found).select("u.tree", F.col("place").alias("block"), path, *told))
        found = _store(whole, f"{folder}/paths-{number}")
    return _met(floors[0], found).select("u.tree", "levels", "members", "path", *told)


def _met(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    same = F.col("u.tree").eqNullSafe(F.col("f.tree")) & (F.col("u.block") == F.col("f.block"))
    return blocks.alias("u").join(paths.alias("f"), same)


def table_manifest(
    rows: DataFrame, columns: list[str], *, id_column: str, group_column: str, received: dict[str, Column] | None = None, fan_out: int = 2
) -> DataFrame:
    """Hash every row into the tree of its group and of the table, and prove it by its path to the root.

    ``columns`` go into a row's hash, in this order. ``received`` gives the
    values that a copy of the table has for some of them; without it a row is
    checked against itself. Returns the id, ``leaf``, ``subroot`` (of the
    group), ``root`` (of the table), ``path`` (the siblings ``left`` and
    ``right`` of each node from the leaf to the root), ``folded_root`` (what
    follows from the received row and the path) and ``verified``.

    Groups are ordered by the bytes of their text and rows by id, nulls first;
    rows with the same id by their hash, so repeated rows are leaves of their
    own whose order doesn't matter. Null is a group like others. An empty table
    gives no rows. Columns that are not named are not read.
    """
    spark: SparkSession = rows.sparkSession
    folder = new_run_dir(spark, "manifest")
    leaf = row_hash(*[F.col(c) for c in columns])
    copy = row_hash(*[(received or {}).get(c, F.col(c)) for c in columns])
    hashed = rows.select(F.col(group_column).cast("string").alias("tree"), F.col(id_column).alias("id"), leaf.alias("hash"), copy.alias("copy"))
    # Hashed once; what follows reads digests instead of the rows.
    leaves = _store(hashed.withColumn("copy", F.when(F.col("copy") != F.col("hash"), F.col("copy"))), f"{folder}/leaves")
    floors, subroots = _climb(_placed(leaves, ["id", "hash"], f"{folder}/placed"), ["id", "copy"], fan_out, f"{folder}/rows")
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("hash"))
    tops, roots = _climb(_placed(groups, ["group"], f"{folder}/groups"), ["group", "hash"], fan_out, f"{folder}/tops")
    none = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    placed = _descend(tops, roots.select("tree", none.alias("path"), "root"), fan_out, f"{folder}/tops").select("levels", "path", "root", F.explode("members").alias("m"))
    crowns = placed.select(
        F.col("m.group").alias("tree"), F.concat(_path(F.col("levels"), F.col("m.place"), fan_out), "path").alias("path"), F.col("m.hash").alias("subroot"), "root"
    )
    found = _descend(floors, _store(crowns, f"{folder}/crowns"), fan_out, f"{folder}/rows")
    width, per_block = F.lit(_WIDTH), F.lit(fan_out**BLOCK_LEVELS)
    whole = F.transform(
        "members",
        lambda m: F.struct(
            m["id"].alias("id"),
            F.substring(F.element_at("levels", 1), (F.pmod(m["place"], per_block) * width + 1).cast("int"), width).alias("leaf"),
            m["copy"].alias("copy"),
            F.concat(_path(F.col("levels"), m["place"], fan_out), "path").alias("path"),
        ),
    )
    each = found.select("subroot", "root", F.explode(whole).alias("m")).select("subroot", "root", "m.*")
    folded = each.withColumn("folded_root", fold(F.coalesce("copy", "leaf"), F.col("path")))
    return folded.select(F.col("id").alias(id_column), "leaf", "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def proof_hash(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["left"], at["right"])), ""), 256)

"""The tree of conversation beginnings: which turns conversations share, and what storing them once saves.

A node is a distinct sequence of first turns.  It is named by the smallest conversation that
starts with it and its depth.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nodepulse.llm.arrays import stored
from nodepulse.llm.joins import join_by_key

ROOT = bytes(16)
PIECE = 1 << 13  # nodes summed up in one go; more if the tree has over PIECE**2
IDS = 4096  # conversation ids joined to one text before they are hashed


def subtree_sums(up: list[int], values: list[int]) -> list[int]:
    """The sum of ``values`` over each node's subtree; ``up`` has each node's parent, before it in the list, or -1.

    A component is split at its centroid, whose removal leaves parts of at most half the
    size.  The totals of the parts below, once they are known, are that of the centroid,
    which is added along the path from there to the component's top.  Splitting
    thus goes no deeper than the logarithm of the size, however deep the tree is.
    """
    size, below, sums = [1] * len(up), [[] for _ in up], list(values)
    for i in range(len(up) - 1, -1, -1):
        if up[i] >= 0:
            size[up[i]] += size[i]
            below[up[i]].append(i)

    def split(top: int) -> int:
        """Complete the sums of the component below ``top`` and return its total."""
        whole, path = size[top], [top]
        while heavy := next((i for i in below[path[-1]] if 2 * size[i] > whole), None):
            path.append(heavy)
        centroid = path.pop()
        lower = sum(split(i) for i in below[centroid])
        total = values[centroid] + lower
        sums[centroid] += lower  # on top of what parts cut off before have added
        if not path:
            return total
        below[path[-1]].remove(centroid)
        for i in path:
            size[i] -= size[centroid]
            sums[i] += total
        return total + split(top)

    for i, parent in enumerate(up):
        if parent < 0:
            split(i)
    return sums


def parents(ids: list, above: list) -> list[int]:
    """The place of each node's parent among ``ids``, -1 for one that isn't there."""
    place = {x: i for i, x in enumerate(ids)}
    return [place.get(x, -1) for x in above]


def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each beginning of a conversation by a hash; rows come in order, a conversation's start without a digest first."""
    key, depth = ROOT, 0
    for batch in batches:
        keys, depths = [], []
        for digest in batch["digest"].to_pylist():
            key, depth = (ROOT, 0) if digest is None else (hashlib.blake2b(key + digest, digest_size=16).digest(), depth + 1)
            keys.append(key)
            depths.append(depth)
        names = ("conv_id", "words", "left")
        yield pa.RecordBatch.from_pydict({"key": keys, "depth": pa.array(depths, pa.int32())} | {n: batch[n] for n in names})


def beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of every conversation: ``key``, ``depth``, ``conv_id``, ``words`` of its last turn and the turns ``left``, itself included."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")
    rows = turns.select("conv_id", "turn", role.alias("role"), digest.alias("digest"), words.alias("words"))
    ids = turns.select("conv_id").union(conversations.select("conv_id")).distinct()
    starts = ids.select("conv_id", *(F.lit(None).alias(x) for x in ("turn", "role", "digest")), F.lit(0).cast("bigint").alias("words"))
    rows = rows.unionByName(starts).where("conv_id IS NOT NULL").repartition("conv_id")
    backwards = [F.col("digest").isNull(), F.desc_nulls_last("turn"), F.desc("role"), F.desc("digest")]
    rows = rows.withColumn("left", F.row_number().over(Window.partitionBy("conv_id").orderBy(*backwards)).cast("bigint"))
    rows = rows.select("conv_id", "digest", "words", "left").sortWithinPartitions("conv_id", F.desc("left"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(link, f"key binary, depth int, conv_id {kind}, words bigint, left bigint")


def tree(places: DataFrame, piece: int) -> DataFrame:
    """The nodes with their parents, cut into pieces of at most ``piece`` nodes.

    ``mass`` counts the turns in a subtree, copies included, so it shrinks with every step down
    and is no less than the number of nodes.  Nodes joined by edges with equal ``mass / piece``,
    rounded down, are a piece: a subtree where that is 0, otherwise a path,
    since two such children would double it.  ``top`` is the piece's highest node.
    """
    nodes = places.groupBy("key").agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.sum("left").alias("mass"), F.max("words").alias("tokens")
    )
    rows = join_by_key(places.select("key", "depth", "conv_id"), stored(nodes, "nodes"), "key", "n_convs")
    rows = rows.withColumn("level", F.floor(F.col("mass") / piece))
    path = Window.partitionBy("conv_id").orderBy("depth")
    rows = rows.withColumn("top", F.min(F.struct("depth", "owner")).over(Window.partitionBy("conv_id", "level")))
    rows = rows.withColumns({"parent": F.lag("owner").over(path), "above": F.lag("top").over(path)})
    saved = ((F.col("n_convs") - 1) * F.col("tokens")).alias("saved")
    leaf = (F.col("mass") == F.col("n_convs")).cast("bigint").alias("leaf")  # nothing follows in any member
    names = ("key", "conv_id", "depth", "parent", "n_convs", "level", "top", "above")
    return rows.where("conv_id = owner").select(*names, leaf, saved)


def hung_on(nodes: DataFrame) -> DataFrame:
    """For each node with pieces below it, their number and totals: ``conv_id``, ``depth``, ``pieces``, ``leaves`` and ``saving``.

    Only pieces that are paths have others below them.  They are at most a few for
    each piece's worth of turns, and are summed up on the driver.
    """
    sums = [F.sum("leaf").alias("leaves"), F.sum("saved").alias("saving")]
    hook = F.min_by(F.struct("depth", "parent", "above"), "depth").alias("hook")
    pieces = stored(nodes.groupBy("top", "level").agg(hook, *sums), "pieces")
    lower = pieces.where("level = 0").groupBy(F.col("hook.above").alias("top"))
    lower = lower.agg(F.sum("leaves").alias("more_leaves"), F.sum("saving").alias("more_saving"))
    paths = pieces.where("level > 0").join(lower, "top", "left").orderBy("top").collect()
    up = parents([row.top for row in paths], [row.hook.above for row in paths])
    leaves = subtree_sums(up, [row.leaves + (row.more_leaves or 0) for row in paths])
    saving = subtree_sums(up, [row.saving + (row.more_saving or 0) for row in paths])
    known = [(row.hook.parent, row.hook.depth, a, b) for row, a, b in zip(paths, leaves, saving, strict=True)]
    kind = nodes.schema["conv_id"].dataType.simpleString()
    known = nodes.sparkSession.createDataFrame(known, f"parent {kind}, depth int, leaves bigint, saving bigint")
    every = pieces.where("level = 0").select("hook.parent", "hook.depth", "leaves", "saving").union(known)
    every = every.where("parent IS NOT NULL").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    return every.agg(F.count("*").alias("pieces"), *(F.sum(x).alias(x) for x in ("leaves", "saving")))


def roll_up(nodes: pa.Table) -> pa.Table:
    """Add ``n_children``, ``n_leaves`` and ``saved_tokens`` to whole pieces of the tree."""
    nodes = nodes.sort_by("depth")
    owners, depths = nodes["conv_id"].to_pylist(), nodes["depth"].to_pylist()
    inner = [a is not None and top != (depth, owner) for a, depth, owner, top in
             zip(nodes["parent"].to_pylist(), depths, owners, [tuple(x.values()) for x in nodes["top"].to_pylist()], strict=True)]
    above = [(p, d - 1) if i else None for p, d, i in zip(nodes["parent"].to_pylist(), depths, inner, strict=True)]
    up = parents(list(zip(owners, depths, strict=True)), above)
    children = nodes["pieces"].to_pylist()
    for parent in up:
        if parent >= 0:
            children[parent] += 1
    sums = [subtree_sums(up, nodes[x].to_pylist()) for x in ("leaves", "saving")]
    out = nodes.select(["key", "conv_id", "depth", "parent", "n_convs"])
    for name, values in zip(("n_children", "n_leaves", "saved_tokens"), [children, *sums], strict=True):
        out = out.append_column(name, pa.array(values, pa.int64()))
    return out


def joined_ids(ends: DataFrame) -> DataFrame:
    """For each ``key`` the SHA-256 of its conversations' ids in ascending order, joined by commas.

    Ids are joined to texts of up to IDS, which one task hashes one after another, so that
    it never holds them all.
    """
    block = F.floor(F.col("conv_id") / IDS).alias("block")
    texts = ends.groupBy("key", block).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if key == at:
                    digest.update(b"," + ids.encode())
                    continue
                if at is not None:
                    done.append((at, digest.hexdigest()))
                at, digest = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.binary()), "ends": pa.array([x for _, x in done], pa.string())})
        if at is not None:
            yield pa.RecordBatch.from_pydict({"key": [at], "ends": [digest.hexdigest()]})

    return texts.repartition("key").sortWithinPartitions("key", "block").mapInArrow(run, "key binary, ends string")


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of all beginnings of conversations, one row for each node.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; ``conversations``
    lists ids, also of those without turns.  Turns go by ``turn``, nulls first, and equal ones
    by role and a digest of the text; a null role or text is empty, and rows without
    an id are left out.  Columns: ``conv_id`` (the smallest member) and ``depth``, which name
    the node, ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in the subtree), ``saved_tokens`` (words that
    members after the first repeat in the subtree's turns) and ``ends_sha256``, of the ids of
    conversations that end there.  Without conversations there is no row.
    """
    places = stored(beginnings(turns, conversations), "beginnings")
    piece = max(PIECE, math.isqrt(places.count()))
    nodes = stored(tree(places, piece), "tree")
    whole = nodes.join(hung_on(nodes), ["conv_id", "depth"], "left")

    def with_more(own: str, more: str) -> Column:
        return (F.col(own) + F.coalesce(more, F.lit(0))).alias(more)

    whole = whole.select(
        "key", "conv_id", "depth", "parent", "n_convs", "top", F.coalesce("pieces", F.lit(0)).alias("pieces"),
        with_more("leaf", "leaves"), with_more("saved", "saving"),
    )
    groups = -(-max(nodes.count(), 1) // piece)
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"key binary, conv_id {kind}, depth int, parent {kind}, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
    rolled = whole.groupBy(F.pmod(F.xxhash64("top"), F.lit(groups))).applyInArrow(roll_up, schema)
    ends = joined_ids(places.where("left = 1").select("key", "conv_id"))
    return rolled.join(ends, "key", "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )

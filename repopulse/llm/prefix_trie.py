"""A trie of conversations that begin alike, with figures for every shared beginning.

A conversation is a path of turns. Paths are put in order and cut into shards of neighbours, so
each shard holds the conversations of a few prefixes, however many conversations one prefix has.
A shard numbers its turns from 1 and packs its part of the trie into a double array: the child of
slot ``s`` by turn ``t`` is slot ``base[s] + t``, and ``check`` of that slot is ``s``. All figures of
a node are sums over conversations, so nodes that several shards share are added up afterwards;
those are only the prefixes of a shard's first and last path.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from repopulse.llm.staging import staged

# Bytes that name a turn in a path.
STEP = 16
# A shard ends at this many turns, with the conversation that reaches them.
SHARD_TURNS = 1 << 16
# Ids of conversations that end at one node are joined in pieces of at most this many.
PIECE = 1000

NODES = T.StructType([T.StructField(name, kind) for name, kind in {
    "shard": T.LongType(), "key": T.BinaryType(), "parent_key": T.BinaryType(), "conv_id": T.LongType(), "depth": T.LongType(),
    "parent_conv_id": T.LongType(), "n_convs": T.LongType(), "n_children": T.LongType(), "n_leaves": T.LongType(),
    "saved_tokens": T.LongType(), "first_end": T.LongType(), "ends": T.StringType()}.items()])
ENDS = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("ends_sha256", T.StringType())])


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """One row per conversation of ``conversations`` (conv_id, turn, role, text): conv_id, path and sizes.

    ``path`` names the turns in order by 16 bytes each, ``sizes`` has the code points of their texts.
    A null turn comes first, a null role or text is empty, and turns with equal numbers are
    ordered by their names. Only those names travel between tasks, never texts.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    name = F.unhex(F.left(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(2 * STEP)))
    turns = conversations.select("conv_id", F.struct("turn", name.alias("name"), F.length(text).alias("size")).alias("turn"))
    turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    # Nulls sort last in arrays but are the first turns.
    turns = turns.withColumn("turns", F.concat(F.filter("turns", lambda t: t["turn"].isNull()),
                                               F.filter("turns", lambda t: t["turn"].isNotNull())))
    return turns.select("conv_id", F.aggregate("turns.name", F.lit(b""), lambda path, name: F.concat(path, name)).alias("path"),
                        F.col("turns.size").alias("sizes"))


def order_paths(paths: DataFrame) -> DataFrame:
    """``paths`` in global order, each with the path before and after it; parts are neighbours."""
    ranged = staged(paths.where(F.col("conv_id").isNotNull()).repartitionByRange("path", "conv_id")
                    .withColumn("part", F.spark_partition_id()), "paths")
    edges = ranged.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    by_part = Window.orderBy("part")
    edges = edges.select("part", F.lag("last").over(by_part).alias("part_before"), F.lead("first").over(by_part).alias("part_after"))
    inside = Window.partitionBy("part").orderBy("path", "conv_id")
    rows = ranged.withColumns({"before": F.lag("path").over(inside), "after": F.lead("path").over(inside)}).join(edges, "part")
    return rows.select("part", "conv_id", "path", "sizes", F.coalesce("before", "part_before").alias("before"),
                       F.coalesce("after", "part_after").alias("after")).sortWithinPartitions("part", "path", "conv_id")


def shared_steps(a: bytes | None, b: bytes | None) -> int:
    """Turns that two paths have in common at the start; -1 if there is no other path."""
    if a is None or b is None:
        return -1
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // STEP
    low, high = 0, most // STEP
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[:middle * STEP] == b[:middle * STEP] else (low, middle)
    return low


def pack(rows: list[list[int]]) -> tuple[list[int], list[int]]:
    """BASE and CHECK of the trie of ``rows``, sorted lists of turn numbers; the root is slot 0."""
    base, check, used = [0], [-1], bytearray(b"\x01")
    waiting, free = deque([(0, 0, 0, len(rows))]), 1
    while waiting:
        slot, depth, at, end = waiting.popleft()
        while at < end and len(rows[at]) == depth:
            at += 1
        children = []
        while at < end:
            turn, start = rows[at][depth], at
            while at < end and rows[at][depth] == turn:
                at += 1
            children.append((turn, start, at))
        if not children:
            continue
        turns = sorted(turn for turn, _, _ in children)
        span, room = turns[-1] - turns[0], free
        while True:  # Move on until all children find a free slot.
            room = used.find(0, room) if room < len(used) else room
            room = len(used) if room < 0 else room
            if room + span >= len(used):
                more = span + len(used) + 1
                used.extend(bytes(more))
                base.extend([0] * more)
                check.extend([-1] * more)
            if not any(used[room + turn - turns[0]] for turn in turns):
                break
            room += 1
        base[slot] = room - turns[0]
        for turn, start, stop in children:
            used[base[slot] + turn] = 1
            check[base[slot] + turn] = slot
            waiting.append((base[slot] + turn, depth + 1, start, stop))
        free = used.find(0, free)
        free = len(used) if free < 0 else free
    return base, check


def open_nodes(path: bytes) -> list[bytes]:
    """Keys of all prefixes of a path, the empty one first."""
    so_far, keys = hashlib.sha256(), []
    for at in range(0, len(path) + 1, STEP):
        keys.append(so_far.digest())
        so_far.update(path[at:at + STEP])
    return keys


def shard_nodes(shard: int, rows: list[dict]) -> Iterator[tuple]:
    """Figures of all nodes of one shard, in the columns of ``NODES``.

    A node that other shards may share has a key, and its figures are only those of this shard.
    """
    numbers: dict[bytes, int] = {}
    turns = [[numbers.setdefault(row["path"][at:at + STEP], len(numbers) + 1) for at in range(0, len(row["path"]), STEP)] for row in rows]
    base, check = pack(turns)
    n_slots = len(base)
    first, depth_of = [None] * n_slots, [0] * n_slots
    convs, children, leaves, saved = ([0] * n_slots for _ in range(4))
    ends: dict[int, list[int]] = {}
    for row, path in zip(rows, turns):
        known = shared_steps(row["before"], row["path"])
        leaf = shared_steps(row["path"], row["after"]) < len(path)
        # Turns shared with the path before are saved once in each node above them.
        left = sum(row["sizes"][:max(known, 0)])
        slot = 0
        for depth in range(len(path) + 1):
            if depth:
                after = base[slot] + path[depth - 1]
                assert check[after] == slot
                slot = after
                depth_of[slot] = depth
            convs[slot] += 1
            first[slot] = row["conv_id"] if first[slot] is None else min(first[slot], row["conv_id"])
            leaves[slot] += leaf
            children[slot] += max(known, 0) <= depth < len(path)
            if depth <= known:
                saved[slot] += left
                left -= row["sizes"][depth - 1] if depth else 0
        ends.setdefault(slot, []).append(row["conv_id"])

    keys: dict[int, bytes] = {}
    for row, path in ((rows[0], turns[0]), (rows[-1], turns[-1])):
        slot = 0
        for depth, key in enumerate(open_nodes(row["path"])):
            slot = base[slot] + path[depth - 1] if depth else 0
            keys[slot] = key
    for slot in range(n_slots):
        if not convs[slot]:
            continue
        above, ended = check[slot], ends.get(slot, [])
        parent = (None, keys[above]) if above in keys else (first[above] if slot else None, None)
        figures = (convs[slot], children[slot], leaves[slot], saved[slot])
        if slot not in keys:
            whole = hashlib.sha256(",".join(map(str, ended)).encode()).hexdigest()
            yield shard, None, parent[1], first[slot], depth_of[slot], parent[0], *figures, None, whole
            continue
        pieces = [ended[at:at + PIECE] for at in range(0, len(ended), PIECE)] or [[]]
        for i, piece in enumerate(pieces):
            yield (shard, keys[slot], parent[1], first[slot], depth_of[slot], None, *(figures if i == 0 else (0, 0, 0, 0)),
                   piece[0] if piece else None, ",".join(map(str, piece)) if piece else None)


def table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def join_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 over the pieces (key, first_end, ends) of each key in order, comma-joined, without holding them all."""
    arrow = to_arrow_schema(ENDS)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = so_far = None
        for batch in batches:
            done = []
            for new, piece in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
                if new != key:
                    if key is not None:
                        done.append((key, so_far.hexdigest()))
                    key, so_far = new, hashlib.sha256(piece.encode())
                else:
                    so_far.update(b"," + piece.encode())
            if done:
                yield table(done, arrow)
        if key is not None:
            yield table([(key, so_far.hexdigest())], arrow)

    return ends.repartition("key").sortWithinPartitions("key", "first_end").select("key", "ends").mapInArrow(join, ENDS)


def trie_nodes(paths: DataFrame) -> DataFrame:
    """A row for every distinct beginning of the conversations in ``paths`` (see :func:`conversation_paths`).

    Columns: conv_id (smallest member; members are the conversations that begin so), depth (turns),
    parent_conv_id (null for the root, which has no turns), n_convs (members), n_children, n_leaves
    (childless nodes below or at it), saved_tokens (code points that needn't be stored or
    computed again, because conversations share them, over the nodes below and at it) and ends_sha256 (over the ids
    of the conversations that end here, ascending and joined by commas). Conversations without turns
    belong to the root; those without an id are left out. Without any, there is no node at all.
    """
    arrow = to_arrow_schema(NODES)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, rows, turns = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                # Between two parts, rows of other tasks may be missing.
                if rows and (turns >= SHARD_TURNS or row["part"] != rows[-1]["part"]):
                    yield table(list(shard_nodes(shard, rows)), arrow)
                    shard, rows, turns = shard + 1, [], 0
                rows.append(row)
                turns += 1 + len(row["sizes"])
        if rows:
            yield table(list(shard_nodes(shard, rows)), arrow)

    nodes = staged(order_paths(paths).mapInArrow(build, NODES), "nodes")
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    shared = nodes.where("key IS NOT NULL")
    merged = shared.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                       F.first("parent_key").alias("parent_key"), *[F.sum(c).alias(c) for c in figures])
    merged = staged(merged.join(join_ends(shared.where("ends IS NOT NULL")), "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "shared")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256"]
    out = merged.join(above, "parent_key", "left").withColumnRenamed("above", "parent_conv_id").select(*columns)

    # The parent of a shard's own node may be shared. Each shard looks up its few shared ones first.
    own = nodes.where("key IS NULL").withColumnRenamed("ends", "ends_sha256")
    looked_up = shared.select("shard", F.col("key").alias("parent_key")).distinct().join(above, "parent_key")
    below = own.where("parent_key IS NOT NULL").join(looked_up, ["shard", "parent_key"]).withColumn("parent_conv_id", F.col("above"))
    return out.unionByName(own.where("parent_key IS NULL").select(*columns)).unionByName(below.select(*columns))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations as they are."""
    return trie_nodes(conversation_paths(spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet")))

"""The tree of turns that conversations have in common at their start.

A node is a sequence of first turns; its members are the conversations that begin with
it.  Conversations become paths of turn hashes.  Splitters cut the sorted paths into
shards, and every node but the splitters' own prefixes lies whole in one shard, which
finishes it alone.  The prefixes of splitters form a small tree, the skeleton, that all
tasks know: for its nodes each shard gives partial figures, which are then added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

# A turn in a path: 16 bytes of hash and 4 with the length of its text.
TURN_BYTES = 20
_TURN = np.dtype([("h1", ">u8"), ("h2", ">u8"), ("chars", ">u4")])
SHARD_BYTES = 256 * 1024
MAX_SHARDS = 1 << 16
# All splitters together; each is cut to its share of this.
MAX_SKELETON_BYTES = 16 * 1024 * 1024
_SAMPLES_PER_SHARD = 20
_NODE_COLUMNS = "depth int, n_convs long, n_children long, n_leaves long, saved_chars long, ends_sha256 string"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): the turns of each conversation in order, as bytes.

    Turns follow by `turn`, null first.  Those with the same number follow by role and the
    start of the text, and then by hash.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    sha = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("start"),
        F.unhex(F.concat(sha, F.lpad(F.hex(F.length(text)), 8, "0"))).alias("hash"))
    if conv_ids is not None:  # an empty hash adds no turn, but gives a conversation without turns its row
        rows = rows.unionByName(conv_ids.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(b"").alias("hash")), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for batch in batches:
            ids, hashes = batch["conv_id"].to_numpy(), batch["hash"].to_pylist()
            cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
            done_ids, done = [], []
            for low, high in zip(cuts, cuts[1:]):
                if low < high and ids[low] != current:
                    if parts:
                        done_ids.append(current)
                        done.append(b"".join(parts))
                    current, parts = int(ids[low]), []
                parts += hashes[low:high]
            yield pa.record_batch([pa.array(done_ids, pa.int64()), pa.array(done, pa.binary())], ["conv_id", "path"])
        if parts:
            yield pa.record_batch([pa.array([current], pa.int64()), pa.array([b"".join(parts)], pa.binary())],
                                  ["conv_id", "path"])

    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "start", "hash").select("conv_id", "hash").mapInArrow(
        run, "conv_id long, path binary")


def choose_splitters(paths: DataFrame, shard_bytes: int) -> list[bytes]:
    """Ascending paths, or starts of long ones, that cut the different paths into shards of about `shard_bytes`.

    They come from a sample of the paths, which decides the size of shards and no result.
    """
    different, size = paths.agg(F.approx_count_distinct("path"), F.avg(F.octet_length("path"))).first()
    shards = min(MAX_SHARDS, int(different * (size or 0) // shard_bytes) + 1)
    if shards == 1:
        return []
    one_in = max(1, different // (_SAMPLES_PER_SHARD * shards))
    longest = max(1, MAX_SKELETON_BYTES // shards // TURN_BYTES) * TURN_BYTES
    sample = sorted(bytes(r[0]) for r in paths.where(F.pmod(F.xxhash64("path"), F.lit(one_in)) == 0).select(
        F.substring("path", 1, longest)).distinct().limit(4 * _SAMPLES_PER_SHARD * shards).collect())
    return sorted({sample[len(sample) * i // shards] for i in range(1, shards)} - {b""}) if sample else []


class Skeleton:
    """The tree of all prefixes of the splitters.  Node 0 is the root, and parents come before children."""

    def __init__(self, splitters: list[bytes]):
        self.splitters = splitters
        self.parent, self.depth, self.chars = [-1], [0], [0]
        self.nodes: list[list[int]] = []  # of each splitter, by depth
        number: dict[tuple[int, bytes], int] = {}
        for splitter in splitters:
            along = [0]
            for at in range(0, len(splitter), TURN_BYTES):
                turn = splitter[at:at + TURN_BYTES]
                key = (along[-1], turn)
                if key not in number:
                    number[key] = len(self.parent)
                    self.parent.append(along[-1])
                    self.depth.append(len(along))
                    self.chars.append(int.from_bytes(turn[16:], "big"))
                along.append(number[key])
            self.nodes.append(along)

    def around(self, shard: int) -> list[tuple[np.ndarray, list[int]]]:
        """Turns and nodes of the splitters below and above a shard: only their prefixes reach beyond it."""
        return [(np.frombuffer(self.splitters[i], _TURN), self.nodes[i]) for i in (shard - 1, shard)
                if 0 <= i < len(self.splitters)]

    def completed(self, sums: pd.DataFrame) -> pd.DataFrame:
        """The figures of all skeleton nodes from their sums over the shards."""
        table = sums.set_index("node").sort_index()
        n, children, leaves, saved = (table[c].to_numpy().copy() for c in (
            "n_convs", "n_children", "n_leaves", "saved_chars"))
        for node in range(len(n) - 1, -1, -1):
            leaves[node] += children[node] == 0
            saved[node] += (n[node] - 1) * self.chars[node]
            if node:
                up = self.parent[node]
                children[up] += 1
                leaves[up] += leaves[node]
                saved[up] += saved[node]
        first = table["conv_id"].to_numpy()
        up = np.array(self.parent)
        return pd.DataFrame({
            "conv_id": first, "parent_conv_id": pd.array(first[up], "Int64"), "depth": self.depth, "n_convs": n,
            "n_children": children, "n_leaves": leaves, "saved_chars": saved,
            "ends_sha256": table["ends_sha256"].fillna(_NO_ENDS)}).assign(
            parent_conv_id=lambda t: t["parent_conv_id"].mask(up < 0))


def shard_nodes(paths: list[bytes], first: np.ndarray, convs: np.ndarray, ends: list[str],
                around: list[tuple[np.ndarray, list[int]]]) -> pd.DataFrame:
    """All nodes of one shard, from its different paths in ascending order.

    Rows with `node` belong to the skeleton and hold only what no skeleton node below them
    has; `above` is the skeleton node over any other row whose parent is in the skeleton.
    """
    turns, sizes = np.frombuffer(b"".join(paths), _TURN), np.array([len(p) // TURN_BYTES for p in paths])
    starts = np.cumsum(sizes) - sizes
    levels, rows, group = [], np.arange(len(paths)), np.zeros(len(paths), np.int64)
    on_splitter = [0 for _ in around]
    for depth in range(sizes.max() + 1):
        if depth:
            keep = sizes[rows] >= depth
            rows, group = rows[keep], group[keep]
            turn = turns[starts[rows] + depth - 1]
            new = np.r_[True, (group[1:] != group[:-1]) | (turn["h1"][1:] != turn["h1"][:-1])
                        | (turn["h2"][1:] != turn["h2"][:-1])]
        else:
            turn, new = np.zeros(len(rows), _TURN), np.arange(len(rows)) == 0
        at = np.flatnonzero(new)
        top = turn[at]
        skeleton = np.full(len(at), -1)
        for i, (splitter, nodes) in enumerate(around):
            if depth == 0:
                skeleton[0] = 0
            elif on_splitter[i] >= 0:
                match = np.flatnonzero((group[at] == on_splitter[i]) & (top == splitter[depth - 1])) \
                    if depth <= len(splitter) else []
                on_splitter[i] = match[0] if len(match) else -1
                if len(match):
                    skeleton[match[0]] = nodes[depth]
        levels.append({
            "up": group[at], "node": skeleton, "conv_id": np.minimum.reduceat(first[rows], at),
            "n_convs": np.add.reduceat(convs[rows], at), "chars": top["chars"].astype(np.int64),
            "ends_sha256": [ends[r] if sizes[r] == depth else None for r in rows[at]]})
        group = np.cumsum(new) - 1
    tables, below = [], None
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        own, count = level["node"] < 0, len(level["node"])
        sums = dict.fromkeys(("n_children", "n_leaves", "saved_chars"), np.zeros(count, np.int64))
        if below is not None:
            whole = below["node"] < 0
            up = below["up"][whole]
            for name in sums:
                sums[name] = np.zeros(count, np.int64)
                np.add.at(sums[name], up, 1 if name == "n_children" else below[name][whole])
        sums["n_leaves"] = sums["n_leaves"] + (own & (sums["n_children"] == 0))
        sums["saved_chars"] = sums["saved_chars"] + np.where(own, (level["n_convs"] - 1) * level["chars"], 0)
        level |= sums
        over = levels[depth - 1] if depth else None
        above = over["node"][level["up"]] if depth else np.full(count, -1)
        parent = over["conv_id"][level["up"]] if depth else np.zeros(count, np.int64)
        tables.append(pd.DataFrame({
            "node": pd.array(level["node"], "Int64"), "above": pd.array(above, "Int64"), "conv_id": level["conv_id"],
            "parent_conv_id": pd.array(parent, "Int64"), "depth": depth,
            **{c: level[c] for c in ("n_convs", "n_children", "n_leaves", "saved_chars")},
            "ends_sha256": pd.array(level["ends_sha256"], "string")}).assign(
            node=lambda t: t["node"].mask(t["node"] < 0),
            parent_conv_id=lambda t: t["parent_conv_id"].mask((above >= 0) | (depth == 0)),
            above=lambda t: t["above"].mask((t["above"] < 0) | t["node"].notna())))
        below = level
    return pd.concat(tables)


def _finish_shards(grouped: DataFrame, skeleton: Skeleton) -> DataFrame:
    """The nodes of every shard; `grouped` has the sorted ids of each path in blocks."""
    held = grouped.sparkSession.sparkContext.broadcast(skeleton)

    @F.pandas_udf("int")
    def shard(paths: pd.Series) -> pd.Series:
        return paths.map(lambda p: bisect_right(held.value.splitters, bytes(p)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, paths, first, convs, ends = None, [], [], [], []

        def finished() -> pa.RecordBatch:
            found = shard_nodes(paths, np.array(first), np.array(convs), [e.hexdigest() for e in ends],
                                held.value.around(current))
            return pa.RecordBatch.from_pandas(found, schema, preserve_index=False)

        for batch in batches:
            for number, path, least, count, ids in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                if number != current:
                    if paths:
                        yield finished()
                    current, paths, first, convs, ends = number, [], [], [], []
                if paths and paths[-1] == path:
                    convs[-1] += count
                    first[-1] = min(first[-1], least)
                    ends[-1].update(b"," + ids.encode())
                else:
                    paths.append(path)
                    first.append(least)
                    convs.append(count)
                    ends.append(hashlib.sha256(ids.encode()))
        if paths:
            yield finished()

    schema = pa.schema([("node", pa.int64()), ("above", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
                        ("depth", pa.int32()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                        ("n_leaves", pa.int64()), ("saved_chars", pa.int64()), ("ends_sha256", pa.string())])
    return grouped.withColumn("shard", shard("path")).repartition(len(skeleton.splitters) + 1, "shard").sortWithinPartitions(
        "shard", "path", "block").select("shard", "path", "first", "convs", "ids").mapInArrow(
        run, f"node long, above long, conv_id long, parent_conv_id long, {_NODE_COLUMNS}")


def prefix_tree(turns: DataFrame, conv_ids: DataFrame | None = None, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per different sequence of first turns, the empty one included.

    `turns` has conv_id, turn, role and text; null roles and texts count as empty, and
    repeated rows are turns of their own.  `conv_ids` may name conversations without turns.
    Rows without a conv_id are left out.  conv_id is a node's least member, parent_conv_id
    that of its parent; n_leaves counts the nodes below it, or itself, that have no
    children; saved_chars is what storing each shared last text of its subtree once would
    save; ends_sha256 is the digest of the ids, in order, of conversations that end here.
    Without conversations there are no rows.  One conversation's turns, 20 bytes each, have
    to fit in a task, as do different paths that agree in more turns than a splitter holds.
    """
    paths = stored(conversation_paths(turns, conv_ids), "conversations")
    skeleton = Skeleton(choose_splitters(paths, shard_bytes))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    # Ids of a path that many conversations share are joined in blocks first.
    grouped = paths.groupBy("path", F.shiftright("conv_id", 16).alias("block")).agg(
        F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("convs"), ids.alias("ids"))
    nodes = _finish_shards(grouped, skeleton)
    columns = ["conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_chars"]
    ended = F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")
    if not skeleton.splitters:
        return nodes.select(*columns, ended)
    nodes = stored(nodes, "conversations")
    # No more rows than the skeleton has nodes, which MAX_SKELETON_BYTES bounds.
    sums = nodes.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in columns[3:]],
        F.max("ends_sha256").alias("ends_sha256")).toPandas()
    top = skeleton.completed(sums)
    spark = turns.sparkSession
    top_rows = spark.createDataFrame(
        pa.Table.from_pandas(top, preserve_index=False), f"conv_id long, parent_conv_id long, {_NODE_COLUMNS}")
    known = spark.createDataFrame([(i, int(c)) for i, c in enumerate(top["conv_id"])], "above long, above_conv_id long")
    below = nodes.where("node is null").join(F.broadcast(known), "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
    return below.select(*columns, ended).union(top_rows.select(*columns, "ends_sha256"))

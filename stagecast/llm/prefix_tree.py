"""A prefix tree of conversations: which share their first turns, and what sharing them saves.

Conversations are sorted by their turns and cut into shards, each a range of the
order. A task builds one shard's tree at a time: it numbers the shard's turns and
puts the conversations into a ternary search tree, the middle one first, so that
the siblings of every node form a balanced search tree. Only the nodes on a
shard's first and last conversation can lie in other shards too. Those few are
merged in the order of the shards, while all others are done at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagecast.llm.shared import stored

IDS_PER_ROW = 256  # ids this close together travel in one row if their conversations are equal

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PART = f"{NODE}, shard long, place int, size long, prefix binary, parent_prefix binary"
NO_ENDS = hashlib.sha256().hexdigest()


class Path(NamedTuple):
    """One distinct sequence of turns: 16 bytes for each turn, their sizes, and the conversations that consist of it."""

    turns: bytes
    sizes: np.ndarray
    n_convs: int
    least: int
    ids: hashlib._hashlib.HASH


def turn_hashes(role: str = "role", text: str = "text") -> list[Column]:
    """Two hashes of what a turn says, ``hash`` and ``other_hash``; a null role or text counts as empty."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    return [F.xxhash64(*said).alias("hash"), F.xxhash64(F.lit(1), *said).alias("other_hash")]


def conversation_paths(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``(conv_id, path, turns)``: each conversation's turns in order, as two hashes and the text's length, and their numbers.

    Rows without a turn number come first, and rows with equal numbers in the order of their hashes. A null role or
    text counts as empty. Rows without a conversation are left out. Texts aren't moved, only their hashes.
    """
    size = F.coalesce(F.length(F.col(text)), F.lit(0)).cast("long").alias("size")
    row = F.struct(F.col(turn).cast("long").alias("turn"), *turn_hashes(role, text), size)
    rows = turns.where(F.col(conversation).isNotNull()).groupBy(F.col(conversation).cast("long").alias("conv_id"))
    ordered = rows.agg(F.sort_array(F.collect_list(row)).alias("turns"))
    path = F.transform("turns", lambda t: F.struct(t["hash"], t["other_hash"], t["size"]))
    return ordered.select("conv_id", path.alias("path"), F.col("turns.turn").alias("turns"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Path]:
    """The distinct paths of sorted rows. A path's ids may come in many rows, in ascending order."""
    last = None
    for batch in batches:
        path = batch.column("path")
        bounds = path.offsets.to_numpy()
        turns = path.values  # a slice keeps the values before it, and the offsets count them
        keys = np.stack([turns.field(i).to_numpy(zero_copy_only=False) for i in range(2)], axis=1).astype(np.int64)
        sizes = turns.field(2).to_numpy(zero_copy_only=False).astype(np.int64)
        rows = zip(bounds[:-1], bounds[1:], *(batch.column(c).to_pylist() for c in ("n_convs", "least", "ids")))
        for low, high, n_convs, least, ids in rows:
            own = keys[low:high].tobytes()
            if last and last.turns == own:
                last.ids.update(b"," + ids.encode())
                last = last._replace(n_convs=last.n_convs + n_convs, least=min(last.least, least))
                continue
            if last:
                yield last
            last = Path(own, sizes[low:high], n_convs, least, hashlib.sha256(ids.encode()))
    if last:
        yield last


def _medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middles of both halves, and so on."""
    spans = [(0, n)]
    while spans:
        low, high = spans.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            spans += [(middle + 1, high), (low, middle)]


def _shard(paths: list[Path], shard: int, schema: pa.Schema) -> pa.RecordBatch:
    """All nodes of one shard. Nodes on its first and last path have a place and count only what no other such node does."""
    turns = np.frombuffer(b"".join(p.turns for p in paths), dtype=np.int64).reshape(-1, 2)
    distinct, number = np.unique(turns, axis=0, return_inverse=True)
    number = number.reshape(-1).tolist()
    size_of = np.zeros(len(distinct), dtype=np.int64)
    size_of[number] = np.concatenate([p.sizes for p in paths])
    starts = np.cumsum([0, *(len(p.sizes) for p in paths)]).tolist()

    # Node 0 is the root. Of the others: the turn, the siblings before and after, the first one met below, and the node above.
    turn, before, after, below, above, depth = [-1], [-1], [-1], [-1], [-1], [0]
    end = [0] * len(paths)
    for i in _medians(len(paths)):
        node = 0
        for code in number[starts[i] : starts[i + 1]]:
            links, at = below, node
            while links[at] >= 0:
                at = links[at]
                if turn[at] == code:
                    break
                links = before if code < turn[at] else after
            else:
                links[at] = len(turn)
                at = len(turn)
                turn.append(code)
                above.append(node)
                depth.append(depth[node] + 1)
                for links in (before, after, below):
                    links.append(-1)
            node = at
        end[i] = node

    n = len(turn)
    n_convs, least, ends = [0] * n, [None] * n, [NO_ENDS] * n
    for path, node in zip(paths, end):
        n_convs[node], least[node], ends[node] = path.n_convs, path.least, path.ids.hexdigest()
    edge = {}  # node: digest of the turns down to it
    for path, node in ((paths[0], end[0]), (paths[-1], end[-1])):
        digest, branch = hashlib.sha256(), []
        while node >= 0:
            branch.append(node)
            node = above[node]
        for i, node in enumerate(reversed(branch)):
            digest.update(path.turns[16 * i - 16 : 16 * i] if i else b"")
            edge[node] = digest.digest()

    # A node's number is greater than that of the node above it, so going backwards meets all below a node before it.
    size = [0, *size_of[turn[1:]].tolist()]
    n_children, n_leaves, saved = [0] * n, [0] * n, [0] * n
    for node in range(n - 1, 0, -1):
        if node in edge:
            continue
        up = above[node]
        n_leaves[node] = n_leaves[node] or 1
        saved[node] += (n_convs[node] - 1) * size[node]
        n_convs[up] += n_convs[node]
        least[up] = least[node] if least[up] is None else min(least[up], least[node])
        n_children[up] += 1
        n_leaves[up] += n_leaves[node]
        saved[up] += saved[node]
    places = {node: i for i, node in enumerate(edge)}
    columns = {
        "conv_id": least,
        "depth": depth,
        "parent_conv_id": [None if up < 0 or up in edge else least[up] for up in above],
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": n_leaves,
        "saved_tokens": saved,
        "ends_sha256": ends,
        "shard": [shard] * n,
        "place": [places.get(node) for node in range(n)],
        "size": size,
        "prefix": [edge.get(node) for node in range(n)],
        "parent_prefix": [edge.get(up) for up in above],
    }
    return pa.record_batch([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def _shards(schema: pa.Schema, shard_turns: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted paths into shards and build each one's tree. A shard ends with the path that brings it to ``shard_turns``."""
    shard = TaskContext.get().partitionId() << 32
    paths, n_turns = [], 0
    for path in _paths(batches):
        paths.append(path)
        n_turns += len(path.sizes) + 1
        if n_turns >= shard_turns:
            yield _shard(paths, shard, schema)
            shard, paths, n_turns = shard + 1, [], 0
    if paths:
        yield _shard(paths, shard, schema)


def _merge_edges(schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the edge nodes of all shards, which come in order. Only the nodes above the current one are kept."""
    open_nodes: list[dict] = []
    done: list[dict] = []

    def close(down_to: int) -> None:
        while len(open_nodes) > down_to:
            node = open_nodes.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            if open_nodes:
                node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
                up = open_nodes[-1]
                up["n_children"] += 1
                up["conv_id"] = min(i for i in (up["conv_id"], node["conv_id"]) if i is not None)
                for total in ("n_convs", "n_leaves", "saved_tokens"):
                    up[total] += node[total]
            done.append(node)

    for batch in batches:
        for row in batch.to_pylist():
            depth = row["depth"]
            if len(open_nodes) > depth and open_nodes[depth]["prefix"] == row["prefix"]:
                node = open_nodes[depth]
                node["conv_id"] = min((i for i in (node["conv_id"], row["conv_id"]) if i is not None), default=None)
                for total in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[total] += row[total]
                if row["ends_sha256"] != NO_ENDS:
                    node["ends_sha256"] = row["ends_sha256"]
            else:
                close(depth)
                open_nodes.append(row)
        if len(done) > 10_000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done.clear()
    close(0)
    yield pa.RecordBatch.from_pylist(done, schema)


def prefix_tree(paths: DataFrame, shard_turns: int = 100_000) -> DataFrame:
    """One row for each node of the tree of ``paths(conv_id, path)``, as ``conversation_paths`` gives them.

    A node is a distinct sequence of first turns, from the root without any; its members are the conversations that
    begin with it. ``conv_id`` is the least of them, ``depth`` the number of turns, ``parent_conv_id`` the ``conv_id``
    of the node one turn shorter, ``n_convs`` the members, ``n_children`` the nodes one turn longer, and ``n_leaves``
    the nodes without children at or below this one. ``saved_tokens`` is what storing each turn at or below this node
    once saves: the turn's size for every member after the first. ``ends_sha256`` is the digest of the ids of the
    conversations that end here, ascending and with commas between.

    A conversation may have an empty path and ends at the root. Without conversations there is no node. Conversation
    ids must be distinct. Only speed and memory depend on ``shard_turns``. A conversation's hashes must fit into a task's memory, but neither a node's members nor the
    conversations that are equal need to.
    """
    schema = to_arrow_schema(StructType.fromDDL(PART))
    near = F.floor(F.col("conv_id") / IDS_PER_ROW)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    rows = paths.groupBy("path", near.alias("near")).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("least"), ids.alias("ids")
    )
    in_order = rows.repartitionByRange("path").sortWithinPartitions("path", "near").drop("near")
    parts = stored(in_order.mapInArrow(partial(_shards, schema, shard_turns), PART), "prefix-tree")
    # At most two nodes a shard for each turn of its first and last conversation, however many conversations it has.
    edges = parts.where("place is not null").repartition(1).sortWithinPartitions("shard", "place")
    edges = stored(edges.mapInArrow(partial(_merge_edges, schema), PART), "prefix-tree-edges")
    names = StructType.fromDDL(NODE).names
    inner = parts.where("place is null")
    top = inner.where("parent_prefix is not null").union(edges)
    parents = edges.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("parent"))
    top = top.join(parents, "parent_prefix", "left").withColumn("parent_conv_id", F.col("parent"))
    return inner.where("parent_prefix is null").select(names).union(top.select(names))

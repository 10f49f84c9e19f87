"""The tree of beginnings that conversations share, as used to plan the reuse of computed prefixes.

A node is a sequence of first turns; its members are the conversations that begin with it.
Conversations are sorted by their turns and dealt out in ranges.  A node whose members lie in
several ranges is a beginning of the first conversation of one of them; so these few paths, the
skeleton, are sent to all workers.  Every other node lies within one range and is finished
there, in one pass over the sorted conversations.  For nodes of the skeleton each range gives
its part, and the parts are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sheetlens.session import scratch_path

#: Characters of the digest that stands for a turn.
STEP = 32
#: Ids of one part's ends that travel in one row.
ENDS_IN_ROW = 50_000
ROWS_IN_BATCH = 20_000


@dataclass
class Skeleton:
    """The nodes on the first path of every range: their children by step, parent, depth, step and text size."""

    children: list[dict[str, int]] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    steps: list[tuple[int, str, int]] = field(default_factory=list)

    def add(self, parent: int, step: str, size: int) -> int:
        self.children.append({})
        self.parents.append(parent)
        self.steps.append((self.steps[parent][0] + 1 if parent >= 0 else 0, step, size))
        return len(self.parents) - 1

    def add_path(self, path: str, sizes: list[int]) -> None:
        at = 0 if self.parents else self.add(-1, "", 0)
        for i, size in enumerate(sizes):
            step = path[i * STEP : (i + 1) * STEP]
            below = self.children[at].get(step)
            if below is None:
                below = self.children[at][step] = self.add(at, step, size)
            at = below


class _Node:
    """A node on the path of the current conversation, with what is known of its members so far."""

    __slots__ = ("place", "step", "size", "first", "members", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, place: int, step: str, size: int):
        self.place, self.step, self.size = place, step, size  # place: in the skeleton, or -1
        self.first, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends = [] if place >= 0 else sha256()
        self.waiting: list[list] = []  # finished children, which need this node's first member


class _Range:
    """Finishes the nodes of one range of sorted conversations; see NODE and PART for its rows."""

    def __init__(self, number: int, skeleton: Skeleton):
        self.number, self.skeleton = number, skeleton
        self.open = [_Node(0 if skeleton.parents else -1, "", 0)]
        self.path, self.nodes, self.parts, self.ends, self.pieces = "", [], [], [], 0

    def add(self, key: int, path: str, sizes: list[int]) -> None:
        same, least = 0, min(len(path), len(self.path)) // STEP
        while same < least and path[same * STEP : (same + 1) * STEP] == self.path[same * STEP : (same + 1) * STEP]:
            same += 1
        self.close(same + 1)
        for i in range(same, len(sizes)):
            step, above = path[i * STEP : (i + 1) * STEP], self.open[-1].place
            self.open.append(_Node(self.skeleton.children[above].get(step, -1) if above >= 0 else -1, step, sizes[i]))
        self.path, last = path, self.open[-1]
        last.members += 1
        last.first = key if last.first is None else min(key, last.first)
        if last.place < 0:  # ids of equal conversations come in ascending order
            last.ends.update(f"{',' if last.members > 1 else ''}{key}".encode())
        else:
            last.ends.append(key)
            if len(last.ends) == ENDS_IN_ROW:
                self.give_ends(last)

    def give_ends(self, node: _Node) -> None:
        if node.ends:
            self.ends.append([node.place, self.number, self.pieces, ",".join(map(str, node.ends))])
            self.pieces, node.ends = self.pieces + 1, []

    def close(self, depth: int) -> None:
        """Finishes all open nodes from this depth on."""
        while len(self.open) > depth:
            node, above = self.open.pop(), self.open[-1] if len(self.open) else None
            if above:
                above.members += node.members
                above.first = node.first if above.first is None else min(node.first, above.first)
            if node.place >= 0:
                self.give_ends(node)
                self.parts.append([node.place, node.first, node.members, node.children, node.leaves, node.saved])
                continue
            leaves = node.leaves if node.children else 1
            saved = node.saved + (node.members - 1) * node.size
            row = [node.first, len(self.open), None, -1, node.members, node.children, leaves, saved, node.ends.hexdigest(), node.step]
            for below in node.waiting:
                below[2] = node.first
            self.nodes += node.waiting
            if above is None:
                self.nodes.append(row)
                continue
            above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + saved
            if above.place >= 0:
                row[3] = above.place
                self.nodes.append(row)
            else:
                above.waiting.append(row)

    def taken(self) -> list[list]:
        """All finished rows, each with nulls for the columns of the other kinds."""
        rows = [[*x, *[None] * 10] for x in self.nodes]
        rows += [[None] * 10 + [*x, *[None] * 4] for x in self.parts] + [[None] * 16 + x for x in self.ends]
        self.nodes, self.parts, self.ends = [], [], []
        return rows


NODE = "first_id {0}, depth int, parent_id {0}, parent int, members bigint, children bigint, leaves bigint, saved bigint, ends_sha256 string, step string"
PART = "place int, least {0}, own_members bigint, own_children bigint, own_leaves bigint, own_saved bigint"
ENDS = "ended int, range int, piece int, ids string"


def _finish(batches: Iterator[pa.RecordBatch], skeleton: Skeleton, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    current, rows = None, []
    for batch in chain(batches, [None]):
        for row in batch.to_pylist() if batch else [None]:
            if current and (row is None or row["range"] != current.number):
                current.close(0)
                rows += current.taken()
                current = None
            if row:
                current = current or _Range(row["range"], skeleton)
                current.add(row["id"], row["path"], row["sizes"])
                if len(current.nodes) >= ROWS_IN_BATCH:
                    rows += current.taken()
            if len(rows) >= ROWS_IN_BATCH or (row is None and rows):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids, whose pieces come in order."""
    last, found, out = None, sha256(), []
    for batch in batches:
        for node, ids in zip(batch.column("ended").to_pylist(), batch.column("ids").to_pylist()):
            if node != last:
                out += [(last, found.hexdigest())] if last is not None else []
                last, found = node, sha256(ids.encode())
            else:
                found.update(f",{ids}".encode())
    out += [(last, found.hexdigest())] if last is not None else []
    yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.int32()), pa.array([x[1] for x in out], pa.string())], ["ended", "digest"])


def shared_prefixes(
    turns: DataFrame, key: str, order: str, role: str = "role", text: str = "text", conversations: DataFrame | None = None
) -> DataFrame:
    """Every distinct sequence of first turns of the conversations, with what its subtree could save.

    Returns ``first_id`` (the smallest member), ``depth`` (0: the root, with no turn), ``parent_id`` (the
    parent's first_id; null for the root), ``members``, ``children``, ``leaves`` (nodes without
    children in the subtree), ``saved`` (UTF-8 bytes of text that members after the first needn't compute
    again, over the subtree), ``ends_sha256`` (of the ids of members with no further turn, ascending,
    comma-joined) and ``step`` (a digest of the node's last role and text).

    ``key`` is an integer column; rows where it is null are left out.  Turns go by ``order``, null first,
    ties by their digest; repeated rows are turns of their own.  Null roles and texts count as empty.
    ``conversations`` may list further ids that have no turns.  No conversations give no nodes.  Other columns
    may have any names.  The digests of one conversation, not its texts, must fit in a task.
    """
    spark = turns.sparkSession
    kind = turns.schema[key].dataType.simpleString()
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    digest = F.substring(F.sha2(F.concat(F.octet_length(said[0]).cast("string"), F.lit(":"), *said), 256), 1, STEP)
    steps = turns.select(F.col(key).alias("id"), F.struct(F.col(order).alias("at"), digest.alias("step"), F.octet_length(said[1]).cast("bigint").alias("size")).alias("turn"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col(key).alias("id")).distinct(), allowMissingColumns=True)
    paths = steps.where("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    run = scratch_path(spark, "prefixes")
    (paths.select("id", F.array_join("turns.step", "").alias("path"), F.col("turns.size").alias("sizes"))
     .repartitionByRange("path", "id").withColumn("range", F.spark_partition_id()).write.parquet(f"{run}/paths"))
    ranged = spark.read.parquet(f"{run}/paths")

    skeleton = Skeleton()
    starts = ranged.groupBy("range").agg(F.min(F.struct("path", "id", "sizes")).alias("first")).orderBy("range").collect()
    for row in starts[1:]:  # one path for each range
        skeleton.add_path(row["first"]["path"], row["first"]["sizes"])
    shared = spark.sparkContext.broadcast(skeleton)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _finish(batches, shared.value, arrow)

    out = ", ".join((NODE, PART, ENDS)).format(kind)
    arrow = to_arrow_schema(spark.createDataFrame([], out).schema)
    sorted_paths = ranged.repartition("range").sortWithinPartitions("range", "path", "id")
    sorted_paths.mapInArrow(finish, out).write.parquet(f"{run}/nodes")
    found = spark.read.parquet(f"{run}/nodes")

    top = _top(found, skeleton, kind)
    names = [f.split()[0] for f in NODE.split(", ") if not f.startswith("parent int")]
    below = found.where("members IS NOT NULL").select(*names, "parent")
    parents = top.select(F.col("place").alias("parent"), F.col("first_id").alias("above"))
    below = below.join(F.broadcast(parents), "parent", "left").withColumn("parent_id", F.coalesce("parent_id", "above"))
    return below.select(*names).unionByName(top.select(*names))


def _top(found: DataFrame, skeleton: Skeleton, kind: str) -> DataFrame:
    """The nodes of the skeleton: the parts of all ranges summed, then summed up from the lowest nodes to the root."""
    spark = found.sparkSession
    parts = found.where("place IS NOT NULL").groupBy("place").agg(
        F.min("least").alias("least"), *(F.sum(f"own_{c}").alias(c) for c in ("members", "children", "leaves", "saved"))
    )
    ends = found.where("ended IS NOT NULL").select("ended", "range", "piece", "ids").repartition("ended")
    ends = ends.sortWithinPartitions("ended", "range", "piece").mapInArrow(_hashed, "ended int, digest string")
    digests = {r["ended"]: r["digest"] for r in ends.collect()}
    sums = {r["place"]: list(r)[1:] for r in parts.collect()}  # as many as the skeleton has nodes
    rows = []
    for place in range(len(skeleton.parents) - 1, -1, -1):  # children come after their parents
        first, members, children, leaves, saved = sums[place]
        depth, step, size = skeleton.steps[place]
        children += len(skeleton.children[place])
        leaves, saved, above = leaves if children else 1, saved + (members - 1) * size, skeleton.parents[place]
        if above >= 0:
            sums[above][3] += leaves
            sums[above][4] += saved
        parent = sums[above][0] if above >= 0 else None
        rows.append((place, first, depth, parent, members, children, leaves, saved, digests.get(place, sha256().hexdigest()), step))
    schema = f"place int, {NODE.format(kind).replace('parent int, ', '')}"
    return spark.createDataFrame(rows, schema)

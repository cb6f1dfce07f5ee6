"""The trie of shared conversation openings, with totals of every subtree.

Each distinct opening of a set of conversations is a node; what its members share has to be
stored or computed only once. Totals of subtrees are found by time-forward processing: nodes are
sorted from the deepest level up, and each sends its totals to its parent through a priority
queue in the same order, so a node finds all that its children sent at the head of the queue.

Subtrees of few conversations are handled whole, many in one task. The nodes above them, which
most conversations pass, are few whatever the input; they take part in a second pass of the same
kind, which starts from the totals of the subtrees below.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.session import cut_lineage

#: Subtrees are handled whole up to this many conversations, or this share of all, whichever is more.
SUBTREE = 1000
SUBTREE_SHARE = 1e-3
#: Messages a task's queue holds in memory before it spills a sorted run.
QUEUE_ROWS = 200_000
#: Conversation ids joined into one text at a time.
ID_SPAN = 1 << 14

ROOT = hashlib.sha256(b"").digest()[:16]


def gathered(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: the turns ``(role, text)`` of each conversation, in order.

    Null turns come first; null roles and texts become empty. Rows without ``conv_id`` belong to no
    conversation and are left out. Repeated rows are turns like any other; ties go by role, then text.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = turns.filter(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def _openings(conversations: DataFrame, crowded: set[bytes] | None = None) -> DataFrame:
    """One row for every opening of every conversation, the empty one included.

    With the ``crowded`` nodes given, ``subtree`` names the first node on the way that isn't one; it is
    null for the crowded ones themselves.
    """

    def walk(batches):
        for batch in batches:
            rows = []
            for conv_id, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist()):
                opening, key, subtree = hashlib.sha256(), ROOT, None
                if crowded is not None and ROOT not in crowded:
                    subtree = ROOT
                rows.append((key, None, 0, conv_id, 0, not turns, subtree))
                for depth, turn in enumerate(turns, 1):
                    for part in (turn["role"].encode(), turn["text"].encode()):
                        opening.update(b"%d:%b" % (len(part), part))
                    parent, key = key, opening.digest()[:16]
                    if subtree is None and crowded is not None and key not in crowded:
                        subtree = key
                    rows.append((key, parent, depth, conv_id, len(turn["text"].encode().split()), depth == len(turns), subtree))
            names = ["key", "parent", "depth", "conv_id", "tokens", "ends", "subtree"]
            types = [pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 7, types)], names)

    return conversations.select("conv_id", "turns").mapInArrow(walk, "key binary, parent binary, depth int, conv_id long, tokens long, ends boolean, subtree binary")


class SpillingQueue:
    """A priority queue that keeps its smallest items in memory and spills sorted runs to nameless files, which end with it."""

    def __init__(self, limit: int) -> None:
        self._limit, self._heap, self._heads = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self._heap, item)
        if len(self._heap) > self._limit:
            self._heap.sort()
            run = self._spilled(self._heap)
            heapq.heappush(self._heads, (next(run), len(self._heads), run))
            self._heap = []

    @staticmethod
    def _spilled(items: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()
        for item in items:
            pickle.dump(item, file)
        file.seek(0)

        def read():
            with file:
                for _ in range(n):
                    yield pickle.load(file)

        n = len(items)
        return read()

    def pop_all(self, key: tuple) -> Iterator[tuple]:
        """Remove and yield the items that start with ``key``, which nothing in the queue precedes."""
        while True:
            spilled = self._heads and (not self._heap or self._heads[0][0] < self._heap[0])
            if not (spilled or self._heap) or (self._heads[0][0] if spilled else self._heap[0])[: len(key)] != key:
                return
            if not spilled:
                yield heapq.heappop(self._heap)
                continue
            item, order, run = self._heads[0]
            following = next(run, None)
            if following is None:
                heapq.heappop(self._heads)
            else:
                heapq.heapreplace(self._heads, (following, order, run))
            yield item


def _passed_up(nodes: Iterable[tuple], queue_rows: int) -> Iterator[tuple]:
    """Add subtree totals to nodes that come from the deepest level up, by key within a level.

    A node travels to its parent as a message and is given out there, together with the parent's
    ``conv_id``. The top of a subtree is given out at once, without one.
    """
    queue = SpillingQueue(queue_rows)
    for key, parent, depth, conv_id, n_convs, tokens, top, children, leaves, saved in nodes:
        saved += (n_convs - 1) * tokens
        for _, _, row in queue.pop_all((-depth, key)):
            children, leaves, saved = children + 1, leaves + row[-2], saved + row[-1]
            yield (*row, conv_id)
        row = (key, parent, depth, conv_id, n_convs, tokens, top, children, leaves or 1, saved)
        if top:
            yield (*row, None)
        else:
            queue.push((1 - depth, parent, row))


def _totals(nodes: DataFrame, queue_rows: int) -> DataFrame:
    """Subtree totals of nodes that lie in one partition with their subtree's top."""
    schema = pa.schema([("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("tokens", pa.int64()),
                        ("top", pa.bool_()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("parent_conv_id", pa.int64())])

    def run(batches):
        found = _passed_up((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), queue_rows)
        while block := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)

    ordered = nodes.sortWithinPartitions(F.col("depth").desc(), "key").select(*schema.names[:-1])
    return ordered.mapInArrow(run, "key binary, parent binary, depth int, conv_id long, n_convs long, tokens long, top boolean, n_children long, n_leaves long, saved_tokens long, parent_conv_id long")


def _end_digests(openings: DataFrame) -> DataFrame:
    """``key, ends_sha256``: digest of the ids of the conversations that end at a node, ascending and joined by commas.

    Ids are sorted and joined in spans by many tasks; only the joined texts of a node pass through one.
    """
    spans = openings.filter("ends").groupBy("key", F.floor(F.col("conv_id") / ID_SPAN).alias("span")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        rows = (row for batch in batches for row in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()))
        for key, parts in groupby(rows, itemgetter(0)):
            ends = hashlib.sha256()
            for n, (_, ids) in enumerate(parts):
                ends.update(("," * (n > 0) + ids).encode())
            yield key, ends.hexdigest()

    def run(batches):
        found = digest(batches)
        while block := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block), (pa.binary(), pa.string()))], ["key", "ends_sha256"])

    return spans.repartition("key").sortWithinPartitions("key", "span").select("key", "ids").mapInArrow(run, "key binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, subtree: int = SUBTREE, queue_rows: int = QUEUE_ROWS) -> DataFrame:
    """All distinct openings of the conversations, with totals of the subtree below each.

    ``conversations`` has a ``conv_id`` of its own in every row and ``turns``, an array of structs with
    filled ``role`` and ``text``, as ``gathered`` gives them; other columns are ignored. A conversation
    is a member of each of its openings, from the one without turns on, which a conversation without
    turns has alone. An empty table has no openings.

    Returns one row per opening: ``conv_id``, its smallest member; ``depth``, its turns; ``parent_conv_id``,
    the smallest member of the opening one turn shorter (null at the root); ``n_convs``, its members;
    ``n_children``; ``n_leaves``, the openings in its subtree that none continues; ``saved_tokens``, the
    words that needn't be repeated if members share the turns of its subtree; and ``ends_sha256``, a
    digest of the members that end here.
    """
    conversations = cut_lineage(conversations.select("conv_id", "turns"))
    limit = max(subtree, int(conversations.count() * SUBTREE_SHARE))
    # At most 1 / SUBTREE_SHARE openings of each depth are as crowded as this.
    crowded = {bytes(r.key) for r in _openings(conversations).groupBy("key").count().filter(F.col("count") > limit).select("key").collect()}
    openings = _openings(conversations, crowded)
    nodes = cut_lineage(openings.groupBy("key", "parent", "depth", "tokens", "subtree").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")))

    none = F.lit(0).cast("long")
    low = nodes.filter(F.col("subtree").isNotNull()).repartition("subtree")
    low = cut_lineage(_totals(low.select("*", (F.col("key") == F.col("subtree")).alias("top"), none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens")), queue_rows))
    sent = low.filter("top").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    high = nodes.filter(F.col("subtree").isNull()).join(sent, "key", "left").withColumn("top", F.col("depth") == 0).fillna(0, ["n_children", "n_leaves", "saved_tokens"])
    high = cut_lineage(_totals(high.repartition(1), queue_rows))

    above = F.broadcast(high.select(F.col("key").alias("parent"), F.col("conv_id").alias("above")))
    whole = low.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).drop("above").unionByName(high)
    return whole.join(_end_digests(openings), "key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

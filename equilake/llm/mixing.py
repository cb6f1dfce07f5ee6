"""Documents of several sources interleaved so that every stretch keeps the target weights.

Each source is cut into blocks of equal bytes. With a weight of ``w``, its k-th block may
start at ``(k - 1) / w`` and is due at ``k / w``; the free block that is due first goes next.
As long as all sources last, none is then a whole block ahead of or behind its exact share.
The schedule names blocks, not documents, and blocks grow with the corpus once there are
``max_blocks`` of them, so its length is bounded.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equilake.session import cut_lineage

#: Weights are whole parts of about this number, which leaves even tiny ones exact enough for any schedule.
PARTS = 1 << 48


def schedule(weights: list[float], blocks: list[int]) -> list[tuple[int, int]]:
    """Order the ``blocks`` of each source, earliest deadline first among the released ones: ``(source, block)``.

    When a source has run out, the others go on by their own releases and deadlines.
    """
    shares = [max(1, round(w * PARTS / sum(weights))) for w in weights]
    whole = sum(shares)
    waiting = [(0, -(-whole // share), i, 0) for i, (share, n) in enumerate(zip(shares, blocks)) if n]
    heapq.heapify(waiting)
    released: list[tuple[int, int, int]] = []
    order, now = [], 0
    while waiting or released:
        if not released:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, due, i, k = heapq.heappop(waiting)
            heapq.heappush(released, (due, i, k))
        _, i, k = heapq.heappop(released)
        order.append((i, k))
        now += 1
        if (k := k + 1) < blocks[i]:
            heapq.heappush(waiting, (k * whole // shares[i], -(-(k + 1) * whole // shares[i]), i, k))
    return order


def mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None, tempering: float = 0.7, block_bytes: int = 1 << 20, max_rows: int = 250_000, max_blocks: int = 1_000_000) -> DataFrame:
    """Give every document its place in a mix of all sources.

    ``docs`` has ``doc_id, source`` and ``text``; other columns are ignored. ``weights`` maps
    sources to shares of the bytes; sources it leaves out weigh their own share of the corpus.
    Without it, a source weighs its bytes to the power ``tempering``. All documents are kept,
    each once: when a source has run out, the others go on in their proportions. Null is a
    source of its own, null texts have no bytes, an empty table gives no rows.

    Returns ``doc_id, source, size, block, slot, place``: read by ``slot``, then ``place``.
    Blocks of a source are filled in random but repeatable order.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    keys = cut_lineage(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id").alias("draw")))
    totals = keys.groupBy("source").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).orderBy("source").collect()
    whole = sum(t.bytes for t in totals)
    shares = [(weights.get(t.source, t.bytes / whole) if weights else t.bytes**tempering) for t in totals]
    block_bytes = max(block_bytes, -(-whole // max_blocks)) if totals else block_bytes
    order = schedule(shares, [-(-t.bytes // block_bytes) for t in totals]) if totals else []
    # One row a source, and one a block.
    spark = keys.sparkSession
    plan = spark.createDataFrame([(t.source, n, -(-t.rows // max_rows)) for n, t in enumerate(totals)], "source string, number int, parts long")
    turns = pd.DataFrame(order, columns=["number", "block"]).astype({"number": "int32", "block": "int64"})
    turns = spark.createDataFrame(turns.assign(slot=range(len(turns))), "number int, block long, slot long")

    # A large source is split into even parts of its random order; running totals of parts join them again.
    part = F.least(F.floor((F.col("draw") / float(1 << 64) + 0.5) * F.col("parts")), F.col("parts") - 1)
    rows = keys.withColumnRenamed("source", "of").join(F.broadcast(plan), F.col("of").eqNullSafe(F.col("source"))).drop("of").withColumn("part", part)
    parts = rows.groupBy("number", "part").agg(F.sum("size").alias("bytes"))
    parts = parts.select("number", "part", (F.sum("bytes").over(Window.partitionBy("number").orderBy("part")) - F.col("bytes")).alias("offset"))
    before = Window.partitionBy("number", "part").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.join(F.broadcast(parts), ["number", "part"]).withColumn("place", F.col("offset") + F.sum("size").over(before) - F.col("size"))
    placed = filled.withColumn("block", F.floor(F.col("place") / block_bytes)).join(F.broadcast(turns), ["number", "block"])
    return placed.select("doc_id", "source", "size", "block", "slot", "place")

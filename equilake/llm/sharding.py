"""Shards of near-equal bytes, cut at quantiles of a size-weighted key sample.

Documents are ordered by the hash of their text, then of their id, so copies lie
together. Sampled splitters range-partition that order, ranges with too many rows are
subdivided, and running totals within and across ranges give every document its exact
place, from which the shard follows. Only keys and sizes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from equilake.session import cut_lineage

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def _range_of(splitters: list[tuple[int, int]], first: int = 0) -> Column:
    """Number of splitters at or below a row's key, found by halving."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    group, member = splitters[mid]
    below = (F.col("group") < group) | ((F.col("group") == group) & (F.col("member") < member))
    return F.when(below, _range_of(splitters[:mid], first)).otherwise(_range_of(splitters[mid + 1 :], first + mid + 1))


def _splitters(keys: DataFrame, total: int, ranges: int, per_range: int) -> list[tuple[int, int]]:
    """Quantile boundaries of about ``ranges * per_range`` keys, drawn with probability proportional to size.

    A boundary falls inside a group of equal texts only where that group fills whole ranges.
    """
    rate = F.col("size") * float(ranges * per_range) / total
    draw = F.pmod(F.xxhash64("member", F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    drawn = sorted((r.group, r.member) for r in keys.filter(draw < rate).select("group", "member").collect())
    cuts = [drawn[len(drawn) * i // ranges] for i in range(1, ranges)] if drawn else []
    hot = {g for g, after in zip([c[0] for c in cuts], [c[0] for c in cuts[1:]]) if g == after}
    return sorted({c if c[0] in hot else (c[0], LOWEST) for c in cuts})


def balanced_shards(docs: DataFrame, n_shards: int, ranges: int = 64, per_range: int = 64, max_rows: int = 5_000_000) -> DataFrame:
    """Assign every document to one of ``n_shards`` shards of near-equal size.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document's size is its
    UTF-8 bytes plus 1; null texts have no bytes. Equal texts stay in one shard unless they
    fill more than a hundredth of it. A shard differs from the mean by at most one such group
    or one document. An empty table gives no rows; rows that repeat an id are placed each.

    Returns ``doc_id, size, text_crc32, shard, slot``; slots of a shard run from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    keys = cut_lineage(docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
        F.xxhash64("doc_id").alias("member"),
    ))
    total = keys.agg(F.sum("size")).first()[0] or 1
    cuts = _splitters(keys, total, ranges, per_range)
    bounds = [(LOWEST, LOWEST), *cuts, (HIGHEST, HIGHEST)]
    ranged = keys.withColumn("range", _range_of(cuts))
    rows = {r["range"]: r["count"] for r in ranged.groupBy("range").count().collect()}

    # An overfull range is subdivided evenly: hashes are spread evenly between its bounds.
    part = F.lit(0)
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        if (parts := -(-rows.get(i, 0) // max_rows)) > 1:
            column, at = ("member", 1) if low[0] == high[0] else ("group", 0)
            share = (F.col(column).cast("double") - float(low[at])) / (float(high[at]) - float(low[at]))
            part = F.when(F.col("range") == i, F.least(F.floor(share * parts), F.lit(parts - 1)).cast("int")).otherwise(part)
    binned = ranged.withColumn("part", part)
    bins = binned.groupBy("range", "part").agg(F.sum("size").alias("bytes"))
    bins = bins.select("range", "part", (F.sum("bytes").over(Window.orderBy("range", "part")) - F.col("bytes")).alias("offset"))

    order = Window.partitionBy("range", "part").orderBy("group", "member", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("range", "part", "group")
    placed = (
        binned.join(F.broadcast(bins), ["range", "part"])
        .withColumn("n", F.count(F.lit(1)).over(order))
        .withColumn("end", F.sum("size").over(order))
        .withColumn("group_end", F.max("end").over(same))
        .withColumn("group_size", F.sum("size").over(same))
    )
    whole = F.col("group_size") <= total / n_shards / 100
    middle = F.when(whole, F.col("group_end") - F.col("group_size") / 2).otherwise(F.col("end") - F.col("size") / 2)
    shard = F.least(F.floor((F.col("offset") + middle) * n_shards / total), F.lit(n_shards - 1)).cast("int")
    placed = cut_lineage(placed.select("doc_id", "size", "text_crc32", "range", "part", "n", shard.alias("shard")))

    earlier = Window.partitionBy("shard").orderBy("range", "part")
    starts = placed.groupBy("shard", "range", "part").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("rows"))
    starts = starts.withColumn("start", F.sum("rows").over(earlier) - F.col("rows") - F.col("first")).drop("first", "rows")
    return placed.join(F.broadcast(starts), ["shard", "range", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("n") + F.col("start")).alias("slot")
    )

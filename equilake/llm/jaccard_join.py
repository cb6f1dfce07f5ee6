"""Links between texts whose word shingles agree, found without comparing all pairs.

The universe of shingles is cut into segments by hash, more of them for larger sets. Two
sets that agree enough differ in fewer shingles than either has segments, so some segment
is the same in both: it is the key they meet under. Each set takes the cheapest signatures
that still leave such a segment: segments of two or more shingles; if these are too few,
all its segments and each of them with one shingle left out; at worst single shingles.
Every candidate pair is then checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.llm.components import components
from equilake.llm.filters import KeyFilter, key_filter
from equilake.llm.words import WordHasher, mix, ngram_hashes
from equilake.session import cut_lineage

WORDS = 5
FULLEST = 2.9  # mean shingles in a segment for the largest sets of a size band
BUCKETS = 256
SEEN = 1_000_000
ROWS_PER_PART = 2_000_000
PAIRS_PER_SET = 4


def shingles(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of five words in a row; a shorter text is one shingle, no words are none."""
    return np.unique(ngram_hashes(words, min(WORDS, len(words)))) if len(words) else words


def _set_id(items: np.ndarray) -> int:
    return int(mix(mix(items ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True))[0])


def _signatures(items: np.ndarray) -> np.ndarray:
    """Keys under which a set meets every set that agrees with it by four fifths.

    Such sets differ in at most a quarter of either's shingles, and are of the same
    power-of-two size band or of neighbouring ones; the smaller also signs for the larger's.
    """
    size = len(items)
    band = size.bit_length()
    return np.concatenate([_signed(items, b) for b in range(band, band + 1 + (size * 5 // 4 >= 1 << band))])


def _signed(items: np.ndarray, band: int) -> np.ndarray:
    count = int(np.ceil((1 << band) / FULLEST))
    segment = items % np.uint64(count)
    order = np.argsort(segment, kind="stable")
    segment, mixed = segment[order], mix(items[order] + np.uint64(band))
    starts = np.flatnonzero(np.diff(segment, prepend=np.uint64(count)))
    sizes = np.diff(starts, append=len(items))
    sums = np.add.reduceat(mixed, starts)
    salts = mix(segment[starts] * np.uint64(64) + np.uint64(band))
    differing = len(items) // 4
    full = sizes >= 2
    if full.sum() > differing:
        return mix(sums[full] + salts[full])
    own = np.repeat(np.arange(len(starts)), sizes)
    rest = np.repeat(full, sizes)
    keys = [mix(sums + salts), mix((sums[own] - mixed + salts[own])[rest])]
    if len(starts) + full.sum() <= differing:
        keys.append(mixed)
    return np.concatenate(keys)


def _sets(docs: DataFrame, schema: str, rows, once: bool = False, kept: KeyFilter | None = None) -> DataFrame:
    """Run ``rows(doc_id, set_id, items)`` for the shingles of every text.

    With ``once``, copies of a set within a task and empty sets are left out. Documents whose id ``kept`` doesn't hold aren't read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(kept)
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, passes, seen = WordHasher(), shared.value, set()
        for batch in batches:
            if passes:
                wanted = passes(pc.fill_null(batch.column(0), 0).to_numpy().view(np.uint64))
                batch = batch.filter(pa.array(wanted))
            if not len(batch):
                continue
            ids = batch.column(0).to_pylist()
            for first, offsets, words in hasher(batch.column(1)):
                found = []
                for i, (begin, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                    items = shingles(words[begin:end])
                    set_id = _set_id(items) if len(items) else 0
                    if once:
                        if not len(items) or set_id in seen:
                            continue
                        seen.add(set_id)
                    found.append(rows(ids[first + i], set_id, items))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*found)], names=names)
                if len(seen) > SEEN:
                    seen.clear()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _longs(values) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _described(doc_id: int, set_id: int, items: np.ndarray) -> tuple:
    counts = np.minimum(np.bincount((items >> np.uint64(40)).astype(np.int64) % BUCKETS, minlength=BUCKETS), 255).astype(np.uint8)
    return pa.array([doc_id], pa.int64()), _longs([set_id]), pa.array([len(items)], pa.int64()), pa.array([counts.tobytes()], pa.binary())


def _signing(_: int, set_id: int, items: np.ndarray) -> tuple:
    keys = _signatures(items)
    return _longs(keys), _longs(np.full(len(keys), set_id, np.uint64))


def _listed(_: int, set_id: int, items: np.ndarray) -> tuple:
    return _longs([set_id]), pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), _longs(items))


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From all signatures of a partition, the groups of sets that share one: each member with the group's first.

    Equal groups are told once.
    """
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
    if not parts:
        return
    keys, sets = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((sets, keys))
    keys, sets = keys[order], sets[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])
    keys, sets = keys[fresh], sets[fresh]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    sizes = np.diff(starts, append=len(keys))
    party = np.add.reduceat(mix(sets.view(np.uint64)), starts).view(np.int64)
    _, once = np.unique(party, return_index=True)
    told = np.zeros(len(starts), bool)
    told[once] = sizes[once] > 1
    member = np.repeat(told, sizes)
    party, size, first = (np.repeat(c, sizes)[member] for c in (party, sizes, sets[starts]))
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (party, size, first, sets[member])], names=["party", "size", "a", "b"])


def _candidates(party: pa.Table, every: bool) -> pa.Table:
    """Pairs of a group that lie in different components and whose bucket counts don't rule a link out.

    A group with more than a few such pairs for each set gives only each component's closest
    one, and says that it isn't ``whole``; with ``every`` it gives them all.
    """
    party = party.sort_by("n_shingles")
    counts = np.frombuffer(b"".join(party["counts"].to_pylist()), np.uint8).reshape(-1, BUCKETS).astype(np.int16)
    size = party["n_shingles"].to_numpy()
    _, component = np.unique(party["component"].to_numpy(), return_inverse=True)
    ends = np.searchsorted(size, size * 5 // 4, "right")
    least, closest = np.full(component.max() + 1, np.inf), np.zeros((component.max() + 1, 2), np.int64)
    pairs, n = [closest[:0]], 0
    for i, end in enumerate(ends):
        other = np.flatnonzero(component[i + 1 : end] != component[i]) + i + 1
        distance = np.abs(counts[other] - counts[i]).sum(1) / (size[other] + size[i])
        order = np.argsort(-distance, kind="stable")
        order = order[distance[order] * 9 <= 1 + 1e-9]
        near, distance = other[order], distance[order]
        found = np.column_stack([np.full(len(near), i), near])
        n += len(near)
        if every or n <= PAIRS_PER_SET * len(size):
            pairs.append(found)
            if every:
                continue
        for own in (component[near], component[found[:, 0]]):
            closer = distance < least[own]  # the closest comes last and stays
            least[own[closer]], closest[own[closer]] = distance[closer], found[closer]
    whole = every or n <= PAIRS_PER_SET * len(size)
    a, b = party["b"].to_numpy()[np.concatenate(pairs) if whole else closest[least < np.inf]].T
    return pa.table({"party": np.full(len(a), party["party"][0].as_py()), "whole": np.full(len(a), whole), "a": a, "b": b})


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of sets with 100 times the shared shingles at least 80 times all of them."""
    pairs = cut_lineage(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct())
    paired = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = key_filter(sets.join(paired, "set_id"), F.coalesce("doc_id", F.lit(0)))
    lists = cut_lineage(_sets(docs, "set_id long, items array<long>", _listed, once=True, kept=wanted).dropDuplicates(["set_id"]))
    first = lists.select(F.col("set_id").alias("a"), F.col("items").alias("a_items"))
    second = lists.select(F.col("set_id").alias("b"), F.col("items").alias("b_items"))
    both = pairs.join(first, "a").join(second, "b")
    shared = F.size(F.array_intersect("a_items", "b_items"))
    return cut_lineage(both.filter(100 * shared >= 80 * (F.size("a_items") + F.size("b_items") - shared)).select("a", "b"))


def _split_groups(groups: DataFrame, sets: DataFrame, joined: DataFrame) -> DataFrame:
    """The groups whose members are still in more than one component."""
    named = groups.select("party", "b").distinct().join(joined.withColumnRenamed("node", "b"), "b", "left")
    named = cut_lineage(named.withColumn("component", F.coalesce("component", "b")))
    split = named.groupBy("party").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y").select("party")
    return named.join(split, "party").join(sets.select(F.col("set_id").alias("b"), "n_shingles", "counts"), "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that reach each other over links of at least four fifths Jaccard similarity.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A text's set holds its
    distinct runs of five words, A-Z lower-cased; a shorter text is one run as a whole. Null
    texts and texts without words have no shingles and no links. Equal sets count as one from
    the start, so copies are never paired. No link between different sets is missed.

    Returns ``doc_id, n_shingles, component_id``, the smallest ``doc_id`` of the group.
    """
    described = cut_lineage(_sets(docs, "doc_id long, set_id long, n_shingles long, counts binary", _described))
    sets = described.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("counts").alias("counts"))
    sets = cut_lineage(sets)
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // 2 // ROWS_PER_PART)

    signed = _sets(docs, "key long, set_id long", _signing, once=True)
    groups = cut_lineage(signed.repartition(parts, "key").mapInArrow(_meeting, "party long, size long, a long, b long"))

    # Most groups are copies of one text: a link of each set to the first of its smallest group joins them.
    # Small remainders are then paired in full. In large ones components look for their closest neighbours,
    # as long as that joins any; only what is still apart then is paired in full too.
    pair = "party long, whole boolean, a long, b long"
    links = _links(docs, sets, groups.groupBy("b").agg(F.min(F.struct("size", "a")).alias("first")).select("first.a", "b"))
    joined, every = components(links), False
    while not groups.isEmpty():
        apart = _split_groups(groups, sets, joined).groupBy("party")
        pairs = cut_lineage(apart.applyInArrow(lambda party: _candidates(party, every), pair))
        more = _links(docs, sets, pairs)
        every = more.isEmpty()
        if not every:
            joined = components(more.union(joined))
        groups = groups.join(pairs.filter("not whole").select("party").distinct(), "party")

    classes = sets.select("set_id", "doc_id").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    member = classes.join(least, "component").select("set_id", "component_id")
    return described.select("doc_id", "set_id", "n_shingles").join(member, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )

"""Shards of equal bytes and source mixes on small made-up tables."""

from collections import Counter, defaultdict

from equilake.llm.mixing import mixed_order, schedule
from equilake.llm.sharding import balanced_shards

SCHEMA = "doc_id long, text string, source string, shard string, slot string"


def _docs(spark):
    rows = [(i, f"text {i} " * (i % 50), f"s{i % 3}" if i % 2 else "hot", "x", "y") for i in range(3000)]
    rows += [(i, "the same text " * 20, "hot", None, None) for i in range(3000, 4500)]
    rows += [(5000, None, None, None, None), (5001, "", None, None, None), (5002, "é" * 40_000, "hot", None, None), (5000, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA), rows


def test_shards_are_even_gapless_and_whole(spark):
    docs, rows = _docs(spark)
    for max_rows in (5_000_000, 20):
        got = balanced_shards(docs, 8, ranges=16, max_rows=max_rows).collect()
        assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
        bytes_, slots = Counter(), defaultdict(list)
        for r in got:
            bytes_[r.shard] += r.size
            slots[r.shard].append(r.slot)
        mean = sum(bytes_.values()) / 8
        assert all(abs(b - mean) <= 80_001 for b in bytes_.values()) and len(bytes_) == 8
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_small_groups_of_copies_stay_together(spark):
    rows = [(i, f"text {i // 3} " * 30, "s", "", "") for i in range(6000)]
    got = balanced_shards(spark.createDataFrame(rows, SCHEMA), 4).collect()
    shard = {r.doc_id: r.shard for r in got}
    assert all(shard[i] == shard[i - i % 3] for i in range(6000))
    sizes = Counter(shard.values())
    assert max(sizes.values()) - min(sizes.values()) < 60


def test_no_source_is_a_block_off_its_exact_weight():
    for weights in ([1 / 3, 1 / 3, 1 / 3], [0.5, 0.3, 0.15, 0.05], [0.6, 0.39996, 0.00004]):
        length = 120_000
        order = schedule(weights, [length] * len(weights))[:length]
        done = [0] * len(weights)
        for now, (i, k) in enumerate(order, 1):
            assert k == done[i]
            done[i] += 1
            assert all(abs(n - w * now / sum(weights)) < 1 + 1e-6 for n, w in zip(done, weights))


def test_a_source_that_runs_out_leaves_its_turns_to_the_others():
    order = schedule([0.5, 0.25, 0.25], [3, 10, 20])
    assert sorted(order) == [(i, k) for i, n in enumerate((3, 10, 20)) for k in range(n)]
    assert Counter(i for i, _ in order[6:16]) == {1: 5, 2: 5}


def test_mix_keeps_every_document_and_its_weights(spark):
    docs, rows = _docs(spark)
    for max_rows in (2_000_000, 100):
        got = mixed_order(docs, {"hot": 0.5, "s0": 0.2, "s1": 0.2, "s2": 0.1}, block_bytes=2000, max_rows=max_rows).collect()
        assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
        blocks = {(r.source, r.block): r.slot for r in got}
        assert len(set(blocks.values())) == len(blocks)
        first = Counter(s for (s, _), slot in blocks.items() if slot < 100)
        assert abs(first["hot"] - 50) <= 1 and abs(first["s2"] - 10) <= 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert balanced_shards(empty, 8).count() == 0 and mixed_order(empty).count() == 0

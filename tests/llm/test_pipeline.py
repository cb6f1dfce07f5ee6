"""The whole pipeline on the small documents, nulls and repeated rows included."""

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def _stored(spark, rows):
    return corpus_pipeline.cut_lineage(spark.createDataFrame(rows, SCHEMA))


def test_stages_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumnRenamed("n_chars", "slot")
    before, columns = docs.count(), docs.columns
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, odd))
        counts.append(docs.count())
        assert name == "shards" or docs.columns == columns
    language, copies, leaks, mix, shards = counts
    assert before * 0.95 < language < before and copies < language and leaks < copies and leaks == mix == shards
    assert leaks > before * 0.7 and docs.select("shard").distinct().count() == 8


def test_null_and_repeated_ids_lose_nothing(spark, odd):
    # Made-up documents: two copies, and others that only share their id with one.
    said = lambda k: " ".join(f"w{k}x{i}" for i in range(30))
    rows = [(i, said(k), "en", "s") for i, k in ((None, 1), (None, 2), (7, 3), (7, 3), (7, 4), (3, 3), (8, 5))]
    docs = corpus_pipeline.cut_lineage(corpus_pipeline.one_of_each_group(spark, _stored(spark, rows), odd))
    left = [(r.doc_id, r.text) for r in docs.collect()]
    assert Counter(left) == Counter([(None, said(1)), (None, said(2)), (3, said(3)), (7, said(4)), (8, said(5))])
    for stage in (corpus_pipeline.without_benchmarks, corpus_pipeline.mixed, corpus_pipeline.sharded):
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, odd))
        assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(left)
    assert docs.select("shard", "slot").distinct().count() == len(left)


def test_shards_follow_the_mix(spark, odd):
    rows = [(i, f"text {i} " * 2000, "en", "ab"[i % 4 == 0]) for i in range(1000)]
    mix = corpus_pipeline.cut_lineage(corpus_pipeline.mixed(spark, _stored(spark, rows), odd))
    turn = {r.id: r.row for r in corpus_pipeline._rows(mix).select("row", "doc.doc_id").toDF("row", "id").collect()}
    shards = {}
    for r in corpus_pipeline.sharded(spark, mix, odd).orderBy("shard", "slot").collect():
        assert r.slot == len(shards.setdefault(r.shard, []))
        shards[r.shard].append(turn[r.doc_id])
    assert len(shards) == 8 and all(own == sorted(own) for own in shards.values())


def test_unlabelled_documents_stay(spark, odd):
    docs = _stored(spark, [(1, "some words", None, "s"), (2, "12 !", None, "s"), (3, None, None, "s")])
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, odd).collect()] == [1]

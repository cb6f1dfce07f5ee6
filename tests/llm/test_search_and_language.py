"""Nearest vectors against brute force, and held-out accuracy of languages."""

import random

import numpy as np
from pyspark.sql import functions as F

from equilake.llm.languages import language, train
from equilake.llm.pivot_search import nearest


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=16)]) for i in range(3000)]
    rows += [(i, rows[7][1]) for i in range(3000, 4000)]
    usable = dict(rows)
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [float("inf")] * 16), (5004, [1.0]), (5006, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("slice", F.lit("x"))
    got = nearest(table, F.col("vec_id") % 50 == 0, slice_rows=900, block_rows=30).collect()
    ids, matrix = np.array(list(usable)), np.array(list(usable.values()))
    found = right = 0
    for query in (i for i in usable if i % 50 == 0):
        own = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        distance = np.sqrt(((matrix - usable[query]) ** 2).sum(1))
        order = [int(i) for i in ids[np.lexsort((ids, distance))] if i != query][:10]
        assert all(abs(r.score - distance[list(ids).index(r.vec_id)]) < 1e-12 for r in own)
        found, right = found + 10, right + len(set(order) & {r.vec_id for r in own})
        if query >= 3000:
            assert [r.vec_id for r in own] == order
    assert right >= 0.9 * found


def test_each_length_is_searched_by_itself(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=2 + i % 3)]) for i in range(300)] + [(None, [1.0, 2.0]), (None, None), (300, [1.0] * 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id").isNull() | (F.col("vec_id") % 50 == 0), slice_rows=40, block_rows=2).collect()
    vectors = {i: np.array(v) for i, v in rows if i is not None}
    for query in range(0, 300, 50):
        own = [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == query]
        others = [i for i in vectors if i != query and len(vectors[i]) == len(vectors[query])]
        wanted = sorted(others, key=lambda i: (np.linalg.norm(vectors[i] - vectors[query]), i))[:10]
        assert len(own) == 10 and len(set(own) & set(wanted)) >= 9
    assert {r.query_id for r in got} == set(range(0, 300, 50))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [4.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.vec_id) for r in nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1), (0, 2)]
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_languages_are_told_apart(spark):
    # Invented texts: random words from short lists of four languages.
    lists = {
        "en": "the of and to in that house water was with from they this", "de": "der die und das ist nicht haus wasser mit von sich auch eine",
        "fr": "le la et les des une maison eau avec pour dans est pas", "es": "el la y los las una casa agua con para en es no",
    }
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(lists[lang].split(), k=rng.randrange(15, 60))), lang) for i in range(800) for lang in [rng.choice(list(lists))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs.filter("doc_id < 500 or lang is null"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "123 !!", None), (903, "the water " * 50_000, "en")], docs.schema)
    got = {r.doc_id: r.p for r in docs.filter("doc_id >= 500").union(odd).select("doc_id", language(F.col("text"), model).alias("p")).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902)) and got[903].lang_pred == "en"
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[500:]) >= 290
    assert all(0 <= p.score <= 1 for p in got.values())


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert docs.select(language(F.col("text"), train(docs)).alias("p")).first().p.lang_pred == "und"

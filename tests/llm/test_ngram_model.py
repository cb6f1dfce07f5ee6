"""Text scores against plain counting, and the trie against dictionaries."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from equilake.llm.ngram_model import END, NgramTrie, RisingSequence, text_scores


def test_rising_sequence_finds_members_only():
    rng = np.random.default_rng(1)
    for n, universe in ((0, 10), (1, 1), (500, 500), (3000, 10**12), (2000, 9000)):
        values = np.sort(rng.choice(universe, n, replace=False) if universe < 10**6 else np.unique(rng.integers(0, universe, n))).astype(np.uint64)
        asked = np.concatenate([values, rng.integers(0, universe, 500).astype(np.uint64)])
        place = {int(v): i for i, v in enumerate(values)}
        assert RisingSequence(values, universe).find(asked).tolist() == [place.get(int(v), -1) for v in asked]


def test_probabilities_after_a_context_sum_to_one():
    # Four invented words: all of them follow any context with probabilities that add up.
    words, counts = np.array([10, 20, 30, 40], np.uint64), np.array([40, 30, 20, 10])
    two, three = np.array([[10, 20], [20, 10], [10, 30]], np.uint64), np.array([[10, 20, 10]], np.uint64)
    trie = NgramTrie(words, counts, [two, three], [np.array([20, 15, 9]), np.array([12])], 100, 0.0)
    for context in ([], [10], [20], [40], [10, 20], [30, 20]):
        total = 0
        for word in words:
            text = np.array([*context, word], np.uint64)
            total += 10 ** trie.score(text, np.arange(len(text)) == 0)[1][-1]
        assert abs(total - 1) < 0.01, context


def test_scores_of_texts(spark):
    rng = random.Random(9)
    docs = [(i, " ".join(rng.choices(["the dog of", "A b", "c the", "of c c"], k=rng.randrange(0, 20))) + f" w{i % 70}", "x") for i in range(400)]
    docs += [(900, None, "x"), (901, "", "x"), (902, "never seen words", "x"), (903, "the dog " * 20_000, "x")]
    tokens = lambda t: [*(t or "").lower().split(), END]
    training = [r for r in docs if r[0] < 300]
    c = Counter(w for _, t, _ in training for w in tokens(t))
    n, v = sum(c.values()), len(c)
    frame = spark.createDataFrame(docs, "doc_id long, text string, count string")
    got = {r.doc_id: r for r in text_scores(frame, frame.filter("doc_id < 300")).collect()}
    assert len(got) == len(docs)
    for i, text, _ in docs:
        r, own = got[i], tokens(text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in c for w in own), n)
        assert math.isclose(r.base_score, sum(math.log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own), rel_tol=1e-9)
        assert r.score < 0
    held = [got[i] for i in range(300, 400)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_rare_ngrams_count_in_a_large_corpus(spark):
    # Made-up texts: after a million equal words, ten occurrences are a hundred-thousandth of all tokens.
    rng = random.Random(4)
    texts = ["so " * 1_000_000, *(" ".join(rng.choices(["new york city", "new york", "old town", "city of", "new", f"w{i % 9}"], k=4)) for i in range(60))]
    c = Counter(tuple(own[i : i + n]) for t in texts for own in [[*t.split(), END]] for n in (1, 2, 3) for i in range(len(own) - n + 1))
    total, sizes = sum(v for g, v in c.items() if len(g) == 1), Counter(v for g, v in c.items() if len(g) == 1)
    discount = min(max(sizes[1] / max(sizes[1] + 2 * sizes[2], 1), 0.1), 0.9)
    kept = {g: v for g, v in c.items() if len(g) > 1 and v >= 5}
    assert {len(g) for g, v in kept.items() if v < 10} == {len(g) for g, v in kept.items() if v > 10} == {2, 3}

    def chance(gram):
        if len(gram) == 1:
            return (c[gram] - discount) / total
        taken = sum((v - 0.75) / c[gram[:-1]] for g, v in kept.items() if g[:-1] == gram[:-1]) if len(gram) == 2 or gram[:-1] in kept else 0
        return (max(kept.get(gram, 0) - 0.75, 0) / c[gram[:-1]]) + (1 - taken) * chance(gram[1:])

    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in text_scores(frame.filter("doc_id > 0"), frame).collect()}
    for i, text in list(enumerate(texts))[1:]:
        own = [*text.split(), END]
        assert abs(got[i] - sum(math.log10(chance(tuple(own[max(0, k - 2) : k + 1]))) for k in range(len(own)))) < 0.05 * len(own), text


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert text_scores(frame, frame.limit(0)).first().score == 0
    assert text_scores(frame.limit(0), frame).count() == 0


def test_rows_with_null_or_repeated_ids_are_scored_each(spark):
    texts = ["one two three", "one two", "four one two", "rare words here"]
    learnt = spark.createDataFrame([(i, texts[i % 3]) for i in range(60)], "doc_id long, text string")
    alone = {t: text_scores(spark.createDataFrame([(1, t)], "doc_id long, text string"), learnt).first().score for t in texts}
    rows = [(None, texts[0]), (None, texts[3]), (7, texts[1]), (7, texts[2]), (7, texts[2])]
    got = text_scores(spark.createDataFrame(rows, "doc_id long, text string"), learnt).collect()
    assert sorted(round(r.score, 9) for r in got) == sorted(round(alone[t], 9) for _, t in rows)


def test_shuffle_files_do_not_pile_up(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    shuffled = lambda: {f.name for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}
    frame = spark.createDataFrame([(i, f"one two three w{i % 9}") for i in range(90)], "doc_id long, text string")
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, set_before = shuffled(), spark.conf.get(setting)
    scores = text_scores(frame, frame)
    assert not shuffled() - before
    assert spark.conf.get(setting) == set_before
    assert scores.count() == 90


def test_lookup_answers_for_many_texts_at_once(spark, monkeypatch):
    found, lookup = [], PandasCogroupedOps.applyInArrow
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", lambda *given: found.append(lookup(*given)) or found[-1])
    # Made-up texts: a frequent word fills the trie, and each text has sixty rare words besides.
    rng = random.Random(6)
    texts = ["so " * 1_500_000, *(" ".join(f"w{rng.randrange(50_000)}" for _ in range(60)) for _ in range(3000))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert text_scores(frame, frame).count() == len(texts)
    assert 0 < sum(answers.count() for answers in found) < len(texts)

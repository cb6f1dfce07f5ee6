"""Near duplicates against comparing all pairs."""

import random

from equilake.llm.components import components
from equilake.llm.jaccard_join import near_duplicates


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = {i: _shingles(t) for i, t, *_ in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {(i, len(sets[i]), root(i)) for i in ids}


def test_groups_equal_brute_force(spark):
    # Invented word salad: base texts of all sizes, copies with growing edits, a passage that many share.
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(60)]
    rows = [(0, None, 1), (1, "", 1), (2, " \n", 1), (3, "one two", 1), (4, "One  TWO", 1), (5, "one two three four five", 1)]
    while len(rows) < 900:
        base = [word() for _ in range(rng.choice([1, 2, 3, 5, 6, 8, 9, 10, 14, 25, 40, 70, 130, 300, 900]))]
        if rng.random() < 0.4:
            base += passage
        for _ in range(rng.choice([1, 2, 6])):
            text = list(base)
            for _ in range(rng.randrange(0, 2 + len(text) // 35)):
                text[rng.randrange(len(text))] = word()
            text = text[rng.randrange(0, 2) :] + [word() for _ in range(rng.randrange(0, 1 + len(text) // 8))]
            rows.append((len(rows), " ".join(text), 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id int")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == _expected(rows)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 200)] + [(7, 7), (300, 301), (301, 300)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 200)}, 301: 300}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0

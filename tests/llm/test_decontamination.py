"""Benchmark passages planted in made-up documents are found, and nothing else."""

import random
from itertools import combinations

from equilake.llm.decontamination import contaminated


def _changed(words, every, rng):
    return [f"new{rng.random()}" if i % every == every - 1 else w for i, w in enumerate(words)]


def test_finds_planted_passages_only(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("the of and to in".split()) if rng.random() < 0.4 else f"w{rng.randrange(5000)}"
    items = [(i, [word() for _ in range(rng.randrange(15, 60))]) for i in range(40)]
    items.append((100, "seven words make up this short item".split()))
    docs, planted = [], set()
    for d in range(600):
        text = [word() for _ in range(rng.randrange(0, 400))]
        if d % 3 == 0:
            item, words = items[d % len(items)]
            part = words if d % 2 or item == 100 else _changed(words, 7, rng)
            at = rng.randrange(len(text) + 1)
            text[at:at] = part
            planted.add((d, item))
        docs.append((d, " ".join(text).upper() if d % 5 == 0 else "\n".join(text), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, " ".join(items[0][1] * 2000), "x"), (902, " ".join(items[0][1]), "x")]
    bench = [(i, " ".join(w), "clash") for i, w in items] + [(200, None, ""), (201, "", ""), (202, "too short", "")]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(bench, "item_id long, text string, doc_id string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted | {(902, 0)}
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})


def test_any_twelve_words_of_fifteen_are_enough(spark):
    # Made-up passages with every choice of three, and some of four, changed words.
    item = [f"w{i}" for i in range(15)]
    changes = [*combinations(range(15), 3), *((i, i + 3, i + 6, i + 9) for i in range(1, 5))]
    docs = [(d, " ".join(["before", *("new" if i in changed else w for i, w in enumerate(item)), "after"])) for d, changed in enumerate(changes)]
    docs.append((None, " ".join(item)))
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.n_agreeing for r in found} == {d: 12 for d in range(455)} | {None: 15}


def test_short_items_are_found_as_a_whole(spark):
    items = ["blue whale song", "four words stand here", "five words are not many", "a pair", "one"]
    texts = [*(f"before {item} after" for item in items), "blue whale and song", "Blue WHALE\nsong", "five words are not", "a pair one"]
    table = lambda key, rows: spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string")
    found = contaminated(table("doc_id", texts), table("item_id", items)).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.last_word) for r in found} == {(0, 0, 1, 3), (1, 1, 1, 4), (2, 2, 1, 5), (6, 0, 0, 2)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g h i j k l m n")], "item_id long, text string")
    assert contaminated(empty, items).count() == 0
    assert contaminated(empty.union(spark.createDataFrame([(1, "a b c")], empty.schema)), items.limit(0)).count() == 0

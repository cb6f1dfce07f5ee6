"""Removal of repeated passages against a plain walk over all strings of the corpus."""

import random

import numpy as np
import pytest

from equilake.llm import repeats
from equilake.llm.repeats import SuffixSorter, without_repeats

SCHEMA = "doc_id long, text string"


def _plain(docs, length):
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for start in range(len(raw) - length + 1):
            string = raw[start : start + length]
            gone[start : start + length] |= string in seen
            seen.add(string)
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
        out.append((str(doc_id), len(raw), [tuple(e) for e in edges.tolist()], bytes(b for b, g in zip(raw, gone) if not g)))
    return sorted(out)


def _found(spark, docs, length):
    table = spark.createDataFrame([(*d, "x", 0) for d in docs], SCHEMA + ", place string, mark int")
    return sorted((str(r.doc_id), r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in without_repeats(table, length).collect())


def _texts(seed):
    draw = random.Random(seed)
    words = ["sea", "Öl", "night", "of", "stone", "a", "river", "bread"]
    passage = lambda n: " ".join(draw.choice(words) for _ in range(n))
    common = [passage(30), passage(12), "ab" * 90, passage(60)]
    docs = [(i, " ".join(draw.choice(common) if draw.random() < 0.4 else passage(draw.randrange(30)) for _ in range(draw.randrange(6)))) for i in range(120)]
    docs += [(500 + i, docs[i][1]) for i in range(20)]
    docs += [(600 + i, docs[i][1].replace("stone", "bone", 1)) for i in range(20)]
    return docs + [(900, None), (901, ""), (902, "z" * 700), (-3, common[0] + "!" + common[3]), (903, passage(4000))]


@pytest.mark.parametrize("length", [100, 40])
def test_repeats_match_a_plain_walk(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(repeats, "PART_BYTES", 20_000)
    docs = _texts(length)
    assert _found(spark, docs, length) == _plain(docs, length)


def test_common_passages_are_dealt_by_longer_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON", 5)
    monkeypatch.setattr(repeats, "SAMPLED", 1)
    monkeypatch.setattr(repeats, "PART_BYTES", 20_000)
    monkeypatch.setattr(repeats, "PART_CONTEXTS", 100)
    docs = _texts(3)
    assert _found(spark, docs, 100) == _plain(docs, 100)


def test_null_and_repeated_ids(spark):
    text = "one long passage that every one of these rows holds from its first word to its last, whatever its id may be"
    docs = [(None, text), (None, text), (4, text + " more"), (4, text + " more"), (5, None)]
    assert _found(spark, docs, 100) == _plain(docs, 100)
    assert _found(spark, [], 100) == []


def test_suffixes_are_sorted_within_groups():
    draw = random.Random(1)
    text = np.frombuffer(bytes(draw.choice(b"ab") for _ in range(3000)), np.uint8)
    sizes = np.array([1, 7, 400, 2, 90, 33])
    suffixes = np.array(draw.sample(range(2960), int(sizes.sum())))
    got = SuffixSorter(text, 40).sort(suffixes, sizes)
    ends = np.cumsum(sizes)
    want = [s for a, b in zip(ends - sizes, ends) for s in sorted(suffixes[a:b].tolist(), key=lambda s: text[s : s + 40].tobytes())]
    assert got.tolist() == want

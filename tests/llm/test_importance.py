"""Importance resampling against a plain version that hashes every run of words by itself."""

import hashlib
import math
import re
import zlib
from collections import Counter

from equilake.llm.importance import RunHasher, resampled

SCHEMA = "doc_id long, text string"


def _runs(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [zlib.crc32(b" ".join(words[i : i + n])) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_crcs_of_runs_follow_from_running_crcs():
    texts = ["One two,  THREE", None, "", "x", "a " * 70, "straße über-all " + "w" * 3000 + " end", "1 2 3 4 5"]
    words, owners, crcs = RunHasher(3)([t and t.encode() for t in texts])
    for n, text in enumerate(texts):
        count, want = _runs(text, 3)
        assert words[n] == count and Counter(crcs[owners == n].tolist()) == Counter(want)


def _plain(docs, target, percent, seed, longest, buckets, least):
    features = [_runs(text, longest) for _, text in docs]
    corpus = Counter(c % buckets for _, crcs in features for c in crcs)
    aim = Counter(c % buckets for text in target for c in _runs(text, longest)[1])
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (aim.total() + buckets)))) for b in range(buckets)]
    rows = []
    for (doc_id, _), (words, crcs) in zip(docs, features):
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[c % buckets] for c in crcs)
        rows.append((doc_id, len(crcs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = able[: math.floor(percent * len(able) / 100)]
    places = {id(r): n for n, r in enumerate(drawn, 1)}
    return sorted((str(r[0]), *r[1:4], places.get(id(r))) for r in rows)


def test_draw_matches_a_plain_version(spark):
    words = ["sum", "prime", "Über", "tea", "rain", "road", "integer", "proof"]
    docs = [(i, " ".join(words[(i * k * k) % 8] for k in range(1, 5 + i % 40))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "?!"), (903, "proof " * 5000), (None, "prime proof " * 20)]
    target = ["Prime proof of an integer sum", None, "integer proof"]
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA + ", weight string, place int")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 2):
        got = resampled(table, aims, percent=25, seed=7, longest=longest, buckets=97).collect()
        want = _plain(docs, target, 25, 7, longest, 97, 20)
        assert sorted((str(r.doc_id), *r[1:]) for r in got) == want


def test_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert resampled(empty, empty, percent=50, seed=1).collect() == []
    same = spark.createDataFrame([(5, "word " * 30)] * 10, SCHEMA)
    got = resampled(same, empty, percent=50, seed=1).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5] and len({r.score for r in got}) == 1

"""Benchmark passages found in training documents by spaced seeds, with changed words tolerated.

A seed hashes a window of words under a fixed mask that leaves some positions out, so a
substituted word there does not hide the match. Seeds that documents and benchmark items
share only tell which item may stand where. All words of the item are then compared with
those of the document, and a passage counts when enough agree closely enough together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.llm.filters import KeyFilter, key_filter
from equilake.llm.words import WordHasher, mix
from equilake.session import cut_lineage

#: Positions of a window that count. Wherever 12 words agree within 15, a seed of one of them is whole.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 4, 6, 7), (0, 2, 3, 6, 10, 11), (0, 1, 2, 3, 4, 7))
#: Items of so few words are looked for as a whole.
SHORT = ((0, 1, 2), (0, 1, 2, 3), (0, 1, 2, 3, 4))
MIN_WORDS = 12
SIMILARITY = 0.8
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _seeds(words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Mask number, first words and hashes of all windows that lie within one text."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    for number, mask in enumerate(MASKS + SHORT):
        n = max(len(words) - mask[-1], 0)
        out = np.full(n, number + 1, np.uint64)
        for i in mask:
            out = out * _STEP + words[i : i + n]
        begins = np.flatnonzero(np.arange(n) + mask[-1] < ends[:n])
        yield number, begins, mix(out[begins])


def _seed_table(texts: DataFrame, key: str, kept: KeyFilter | None = None) -> DataFrame:
    """``key, mask, at, seed`` for the seeds of all texts, or of those that ``kept`` lets through.

    Without ``kept``, texts are items: a short mask then only counts if it spans the whole text.
    """
    shared = texts.sparkSession.sparkContext.broadcast(kept)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, passes = WordHasher(), shared.value
        for batch in batches:
            for first, offsets, words in hasher(batch.column(1)):
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
                for number, begins, seeds in _seeds(words, offsets):
                    if passes is not None:
                        hit = passes(seeds)
                    elif number >= len(MASKS):
                        hit = np.diff(offsets)[text[begins]] == len(SHORT[number - len(MASKS)])
                    else:
                        hit = slice(None)
                    begins, seeds = begins[hit], seeds[hit]
                    own = text[begins]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(first + own)), pa.array(np.full(len(own), number, np.int32)),
                         pa.array((begins - offsets[own]).astype(np.int32)), pa.array(seeds.view(np.int64))],
                        names=[key, "mask", "at", "seed"],
                    )

    return texts.select(F.col(key).cast("long"), "text").mapInArrow(rows, f"{key} long, mask int, at int, seed long")


def _word_table(texts: DataFrame, key: str, kept: KeyFilter | None = None) -> DataFrame:
    """``key, words`` with the word hashes of all texts, or of those whose key ``kept`` lets through."""
    shared = texts.sparkSession.sparkContext.broadcast(kept)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, passes = WordHasher(), shared.value
        for batch in batches:
            if passes is not None:
                batch = batch.filter(pa.array(passes(batch.column(0).fill_null(0).to_numpy().view(np.uint64))))
            for first, offsets, words in hasher(batch.column(1)):
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lists)), lists], names=[key, "words"])

    return texts.select(F.col(key).cast("long"), "text").mapInArrow(rows, f"{key} long, words array<long>")


def _joined(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join in which a null key is a key like others."""
    return left.join(right.withColumnRenamed(key, "other"), F.col(key).eqNullSafe(F.col("other"))).drop("other")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark items, or long parts of them, in documents.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are
    ignored. An item is found where 12 of its words (all, if it has fewer) agree in order
    within 15, so up to a fifth may be replaced. Case of A-Z does not matter. Items of
    three to five words are found where they stand as a whole. Null and empty items are never
    found, nor are single words and pairs, which are no passage. Repeated rows count once.

    Returns one row per document and item found: ``doc_id, item_id, first_word, last_word``
    (counted from 0 in the document) and ``n_agreeing``. Clean documents have no row.
    """
    items = _seed_table(benchmark, "item_id")
    hits = _seed_table(docs, "doc_id", key_filter(items, F.col("seed")))
    wanted = items.select("item_id", "mask", "seed", F.col("at").alias("item_at"))
    lined_up = cut_lineage(hits.join(wanted, ["seed", "mask"]).select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    # Of each document only the stretches that items may cover are shuffled again.
    sizes = _word_table(benchmark, "item_id").select("item_id", F.size("words").alias("n_words")).groupBy("item_id").agg(F.max("n_words").alias("n_words"))
    places = _joined(lined_up, sizes, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift", "n_words")).alias("places"))
    texts = _word_table(docs, "doc_id", key_filter(lined_up, F.coalesce("doc_id", F.lit(0))))
    begin = lambda p: F.greatest(p["shift"], F.lit(0))
    stretch = lambda p: F.struct(p["item_id"].alias("item_id"), p["shift"].alias("shift"), F.slice("words", begin(p) + 1, p["shift"] + p["n_words"] - begin(p)).alias("said"))
    said = _joined(texts, places, "doc_id").select("doc_id", F.explode(F.transform("places", stretch)).alias("p")).select("doc_id", "p.*")

    start = F.greatest("shift", F.lit(0))
    same = F.transform("said", lambda word, i: F.when(word == F.get("words", start - F.col("shift") + i), start + i))
    needed = F.least(F.lit(MIN_WORDS), F.size("words"))
    spread = F.transform("agreeing", lambda word, i: F.get("agreeing", i + needed - 1) - word + 1)
    return (
        _joined(said, _word_table(benchmark, "item_id"), "item_id")
        .withColumn("agreeing", F.filter(same, lambda i: i.isNotNull()))
        .filter(F.exists(spread, lambda width: F.coalesce(width * SIMILARITY <= needed, F.lit(False))))
        .groupBy("doc_id", "item_id")
        .agg(F.min(F.array_min("agreeing")).alias("first_word"), F.max(F.array_max("agreeing")).alias("last_word"), F.max(F.size("agreeing")).cast("int").alias("n_agreeing"))
    )

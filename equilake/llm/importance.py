"""Documents drawn so that their words are distributed like those of a target text.

Features are runs of words, counted in hashed buckets. A bucket that is more frequent in the
target than in the corpus adds to a document's weight, others take from it, and Gumbel noise
turns the highest scores into a draw without replacement.

A feature's hash is the CRC-32 of its words joined by single spaces. Each text is brought into
that form and scanned once, storing the running CRC at every word's start and end. The CRC of any
run of words then follows from two of them: CRCs are linear over GF(2), so shifting the CRC of what
comes before by the run's length and adding it cancels all that lies before the run.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equilake.llm.numbering import numbered
from equilake.session import cut_lineage

#: Texts are hashed together up to this many bytes, which bounds the arrays in use.
BLOCK_BYTES = 1 << 20
#: ASCII letters in lower case, digits and all other UTF-8 bytes stay; the rest separates words.
_FORM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: What one byte does to a CRC register: the CRC of a single byte without its fixed first and last steps.
_STEP = np.array([zlib.crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)


def _applied(columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Product of a 32 x 32 bit matrix and each value."""
    bits = (values[:, None] >> np.arange(32, dtype=np.uint32)) & 1
    return np.bitwise_xor.reduce(np.where(bits == 1, columns, 0).astype(np.uint32), axis=1)


class Shift:
    """Moves CRCs past a number of zero bytes: one table look-up per byte of the CRC and bit of the number."""

    def __init__(self) -> None:
        unit = np.uint32(1) << np.arange(32, dtype=np.uint32)
        self._columns = _STEP[unit & 255] ^ (unit >> 8)
        self._tables: list[np.ndarray] = []

    def _table(self, power: int) -> np.ndarray:
        while len(self._tables) <= power:
            octets = np.arange(256, dtype=np.uint32)
            self._tables.append(np.stack([_applied(self._columns, octets << np.uint32(8 * i)) for i in range(4)]))
            self._columns = _applied(self._columns, self._columns)
        return self._tables[power]

    def __call__(self, crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        out = crcs.copy()
        for power in range(int(lengths.max(initial=0)).bit_length()):
            at = np.flatnonzero((lengths >> power) & 1)
            table, c = self._table(power), out[at]
            out[at] = table[0][c & 255] ^ table[1][(c >> 8) & 255] ^ table[2][(c >> 16) & 255] ^ table[3][c >> 24]
        return out


class RunHasher:
    """CRCs of all runs of 1 to ``longest`` words of many texts."""

    def __init__(self, longest: int) -> None:
        self._longest, self._shift = longest, Shift()

    def __call__(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(words, owners, crcs)``: words of each text; for every run, the number of its text and its CRC."""
        counts, lengths, ends = [], [], []
        for text in texts:
            words = (text or b"").translate(_FORM).split()
            counts.append(len(words))
            lengths += map(len, words)
            ends += accumulate(words[1:], lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=zlib.crc32(words[0])) if words else ()
        count, length, end = np.array(counts, np.int64), np.array(lengths, np.int64), np.array(ends, np.uint32)
        text_of = np.repeat(np.arange(len(texts)), count)
        # The CRC before a word is that of the word before it and one space; before a text's first word it is 0.
        register = end ^ np.uint32(0xFFFFFFFF)
        spaced = _STEP[(register ^ 32) & 255] ^ (register >> 8) ^ np.uint32(0xFFFFFFFF)
        start = np.zeros(len(end), np.uint32)
        start[1:] = np.where(text_of[1:] == text_of[:-1], spaced[:-1], 0)
        stop = np.cumsum(length + 1)
        owners, crcs = [], []
        for n in range(min(self._longest, len(end))):
            last = len(end) - n
            whole = np.flatnonzero(text_of[:last] == text_of[n:])
            size = stop[whole + n] - (stop[whole] - length[whole])
            owners.append(text_of[whole])
            crcs.append(end[whole + n] ^ self._shift(start[whole], size))
        return count, np.concatenate(owners or [text_of]), np.concatenate(crcs or [end])


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[bytes | None]]]:
    """``(first, texts)`` for runs of texts of about ``BLOCK_BYTES``."""
    block, size, first = [], 0, 0
    for n, text in enumerate(texts.cast(pa.large_binary())):
        block.append(text.as_py())
        size += len(block[-1] or b"")
        if size >= BLOCK_BYTES:
            yield first, block
            block, size, first = [], 0, n + 1
    if block:
        yield first, block


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket. Each task adds up its own; one row a bucket comes back."""

    def count(batches):
        hasher, total = RunHasher(longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, block in _blocks(batch.column(0)):
                total += np.bincount(hasher(block)[2] % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])], ["bucket", "n"])

    out = np.zeros(buckets)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share of the target to its share of the corpus, add-one smoothed."""
    ratio = ((target + 1) * (corpus.sum() + len(corpus))) / ((corpus + 1) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def noise(seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on seed and ``doc_id`` alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / 4294967296.0))).cast("long")


def resampled(docs: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 2, buckets: int = 10_000, min_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents by how much they resemble the ``target`` texts.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored. Words are
    runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Texts with fewer than
    ``min_words`` words are weighed but never drawn. Null texts have no words; without any target
    text all weights follow from the corpus alone. Rows with null or repeated ids are drawn each by
    itself, with the same noise. An empty table gives no rows.

    Returns ``doc_id, n_features, weight, score, rank``: ``rank`` counts the drawn documents from the
    highest score, ties to the smaller id, and is null for the others.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches):
        hasher = RunHasher(longest)
        for batch in batches:
            for first, block in _blocks(batch.column(1)):
                words, owners, crcs = hasher(block)
                total = np.zeros(len(block), np.int64)
                np.add.at(total, owners, gain[crcs % buckets])
                columns = [batch.column(0).slice(first, len(block)), pa.array(words), pa.array(np.bincount(owners, minlength=len(block))), pa.array(total)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + noise(seed)).withColumn("long_enough", F.col("n_words") >= min_words))
    placed = numbered(scored, F.col("long_enough").desc(), F.col("score").desc(), F.col("doc_id"), name="place")
    wanted = percent * placed.filter("long_enough").count() // 100
    drawn = F.col("long_enough") & (F.col("place") <= wanted)
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place")).alias("rank"))

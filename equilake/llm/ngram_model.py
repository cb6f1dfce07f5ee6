"""Scores of whole texts by an n-gram model with a compact trie at its head.

The model holds every n-gram up to three words that occurs five times or more. Those that
make up a fixed share of all tokens are in a trie, so what each task loads is bounded whatever
the corpus. The children of all contexts of a level form one rising sequence, stored in
Elias-Fano form; a lookup is a successor search within the context's own stretch.
Probabilities are quantised to a byte. All other words and n-grams lie in tables split by
key. What one adds to a text's score does not depend on the rest of the text, so a join looks
them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.llm.filters import KeyFilter, key_filter
from equilake.llm.words import WordHasher, mix
from equilake.session import cut_lineage, shuffle_files_freed

END = np.uint64(0xE2D0F7E4C0FFEE11)
WORD_SHARE, GRAM_SHARE = 1e-6, 1e-5
MIN_COUNT = 5
DISCOUNT = 0.75
BLOCK_TOKENS = 400_000
PART_BYTES = 24_000_000
#: Counts that a task holds before it sends them.
HELD_GRAMS = 500_000
#: Keys that a task looks up at once, for each part on average, so that messages stay large however many parts there are.
LEAST_KEYS = 256
#: Rare words and n-grams are looked up in so many turns, each for its share of all keys, so that only one share is on disk at a time.
TURNS = 2


class RisingSequence:
    """Distinct rising integers in Elias-Fano form: low bits packed, high bits as unary gaps."""

    def __init__(self, values: np.ndarray, universe: int) -> None:
        n = max(len(values), 1)
        self._low = max(int(universe // n).bit_length() - 1, 0)
        bits = (values[:, None] >> np.arange(self._low, dtype=np.uint64)) & np.uint64(1)
        self._packed = np.concatenate([np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.zeros(8, np.uint8)])
        high = (values >> np.uint64(self._low)).astype(np.int64)
        unary = np.zeros(len(values) + (universe >> self._low) + 2, np.uint8)
        unary[high + np.arange(len(values))] = 1
        self._unary, self._length = np.packbits(unary, bitorder="little"), len(unary)
        self._starts: np.ndarray | None = None

    def _low_bits(self, at: np.ndarray) -> np.ndarray:
        first = at * self._low
        byte, out = first >> 3, np.zeros(len(at), np.uint64)
        for i in range((self._low + 14) // 8):
            out |= self._packed[byte + i].astype(np.uint64) << np.uint64(8 * i)
        return (out >> (first & 7).astype(np.uint64)) & np.uint64((1 << self._low) - 1)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1."""
        if self._starts is None:  # where each run of equal high bits begins
            gaps = np.flatnonzero(np.unpackbits(self._unary, count=self._length, bitorder="little") == 0)
            self._starts = np.concatenate([[0], gaps - np.arange(len(gaps))]).astype(np.int32)
        high = (values >> np.uint64(self._low)).astype(np.int64)
        wanted = values & np.uint64((1 << self._low) - 1)
        begin, end = self._starts[high].astype(np.int64), self._starts[high + 1].astype(np.int64)
        last = end
        for _ in range(int((end - begin).max(initial=0)).bit_length()):
            middle = (begin + end) >> 1
            under = (begin < end) & (self._low_bits(np.minimum(middle, last - 1).clip(0)) < wanted)
            begin, end = np.where(under, middle + 1, begin), np.where(under, end, np.maximum(middle, begin))
        hit = begin < last
        hit[hit] = self._low_bits(begin[hit]) == wanted[hit]
        return np.where(hit, begin, -1)


class Quantised:
    """Numbers stored as one byte each: the middle of 256 equally filled ranges."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = np.quantile(values, (np.arange(256) + 0.5) / 256) if len(values) else np.zeros(256)
        edges = (self._levels[1:] + self._levels[:-1]) / 2
        self._codes = np.searchsorted(edges, values).astype(np.uint8)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self._levels[self._codes[at]]


class NgramTrie:
    """Log probabilities of kept n-grams, interpolated with those of shorter ones by absolute discounting."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, grams: list[np.ndarray], totals: list[np.ndarray], n_tokens: int, discount: float, lefts: list[np.ndarray] | None = None) -> None:
        """``grams`` has the two-word and three-word rows of word hashes, ``totals`` their counts.

        ``lefts`` has the weight that words and two-word rows leave to shorter contexts. Without
        it, only the given n-grams take from that weight.
        """
        self.words, order = np.unique(words, return_index=True)
        self.counts = counts[order]
        base = (self.counts - discount) / max(n_tokens, 1)
        self.word_scores = np.log10(base)
        size = np.uint64(max(len(self.words), 1))
        ids = [np.searchsorted(self.words, g).astype(np.uint64) for g in grams]
        self.levels, self.scores, self.backoffs = [], [], []
        above, chance = self.counts, base
        lefts = [lefts[0][order], lefts[1]] if lefts else None
        for n, (gram, total) in enumerate(zip(ids, totals), 2):
            context = gram[:, 0].astype(np.int64)
            for level, i in zip(self.levels, range(1, n - 1)):
                context = level.find(context.astype(np.uint64) * size + gram[:, i])
            order = np.argsort(context.astype(np.uint64) * size + gram[:, -1])
            context, gram, total = context[order], gram[order], total[order]
            if lefts and n == 2:
                lefts[1] = lefts[1][order]
            own = (total - DISCOUNT) / above[context]
            left = lefts[n - 2] if lefts else np.maximum(1 - np.bincount(context, own, minlength=len(above)), 1e-6)
            if n == 2:
                shorter = base[gram[:, 1].astype(np.int64)]
            else:
                shorter = chance[self.levels[0].find(gram[:, 1] * size + gram[:, 2])]
            chance = own + left[context] * shorter
            self.levels.append(RisingSequence(context.astype(np.uint64) * size + gram[:, -1], int(size) * max(len(above), 1)))
            self.scores.append(Quantised(np.log10(chance)))
            self.backoffs.append(Quantised(np.log10(left)))
            above = total

    def score(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each word in ``words`` of the trie or -1, and its log probability.

        ``first`` marks the first word of each text. Words that the trie lacks only get the
        weight their contexts leave them; their own probability is to be added.
        """
        if not len(self.words):
            return np.full(len(words), -1), np.zeros(len(words))
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        at = np.where(self.words[at] == words, at, -1)
        scores = np.where(at >= 0, self.word_scores[at], 0.0)
        size, context, opening = np.uint64(len(self.words)), at, first
        for level, known, backoff in zip(self.levels, self.scores, self.backoffs):
            before = np.concatenate([[-1], context[:-1]])
            before[opening] = -1
            seen = np.flatnonzero(before >= 0)
            scores[seen] += backoff[before[seen]]
            context = np.full(len(words), -1)
            both = seen[at[seen] >= 0]
            context[both] = level.find(before[both].astype(np.uint64) * size + at[both].astype(np.uint64))
            hit = np.flatnonzero(context >= 0)
            scores[hit] = known[context[hit]]
        return at, scores


def _tokens(batch: pa.RecordBatch, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, word hashes with an end token after each text, and where texts begin, for blocks of a batch."""
    start, texts, size, parts, sizes = 0, 0, 0, [], []
    for first, offsets, words in hasher(batch.column(1)):
        parts.append(np.insert(words, offsets[1:], END))
        sizes.append(np.diff(offsets) + 1)
        size, texts = size + len(parts[-1]), first + len(offsets) - 1
        if size >= BLOCK_TOKENS or texts == len(batch):
            yield start, np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)
            start, size, parts, sizes = texts, 0, [], []


def _key(n: int, context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hash of an ``n``-gram from those of its context and its shorter n-gram."""
    return mix((context * np.uint64(0x9E3779B97F4A7C15) + shorter) ^ np.uint64(n))


def _grams(words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Length, start, hash, context and shorter n-gram of all runs of two and three words within a text.

    The context lacks the last word, the shorter n-gram the first; both are given by their hashes.
    """
    ends, shorter = np.repeat(offsets[1:], np.diff(offsets)), words
    for n in (2, 3):
        at = np.flatnonzero(np.arange(len(words)) + n <= ends)
        keys = _key(n, shorter[at], shorter[at + 1])
        yield n, at, keys, shorter[at], shorter[at + 1]
        longer = np.zeros(len(words), np.uint64)
        longer[at] = keys
        shorter = longer


def _gaps(rising: np.ndarray) -> bytes:
    """Rising 32-bit numbers as their gaps, byte by byte of all gaps, so that the mostly empty upper bytes compress well."""
    return np.diff(rising, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_gaps(packed: pa.Scalar) -> np.ndarray:
    columns = np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(columns.T).view(np.uint32).ravel(), dtype=np.uint32)


def _parts(docs: DataFrame) -> int:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)


def _repeated(docs: DataFrame, parts: int) -> KeyFilter:
    """Filter that lets the lower half of every hash through whose n-gram occurs ``MIN_COUNT`` times or more.

    Hashes are dealt out by their upper half, so only the lower half is sent.
    """

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, half = WordHasher(), np.uint64(32)
        for _, words, offsets in (block for batch in batches for block in _tokens(batch, hasher)):
            keys = np.concatenate([keys for _, _, keys, _, _ in _grams(words, offsets)])
            keys, counts = np.unique(((keys >> half) % np.uint64(parts) << half) | (keys & np.uint64(0xFFFFFFFF)), return_counts=True)
            part, low, counts = (keys >> half).astype(np.int32), keys.astype(np.uint32), np.minimum(counts, MIN_COUNT).astype(np.uint8)
            cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(part)]
            spans = list(zip(cuts, cuts[1:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts[:-1]]), pa.array([_gaps(low[a:b]) for a, b in spans], pa.binary()), pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())],
                names=["part", "low", "counts"],
            )

    def summed(table: pa.Table) -> pa.Table:
        low = np.concatenate([_from_gaps(x) for x in table["low"]])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table["counts"]])
        order = np.argsort(low)
        low = low[order]
        first = np.flatnonzero(np.diff(low.astype(np.int64), prepend=-1))
        often = np.add.reduceat(counts[order], first, dtype=np.int64) >= MIN_COUNT
        return pa.table({"low": pa.array(low[first[often]].astype(np.int64))})

    blocks = docs.select("doc_id", "text").mapInArrow(sent, "part int, low binary, counts binary")
    return key_filter(blocks.groupBy("part").applyInArrow(summed, "low long"), F.col("low"))


def _merged(counted: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``keys, contexts, shorter, counts`` with the counts of equal keys added."""
    keys, contexts, shorter, counts = (np.concatenate(c) for c in zip(*counted))
    keys, first, own = np.unique(keys, return_index=True, return_inverse=True)
    return keys, contexts[first], shorter[first], np.bincount(own, counts).astype(np.int64)


def _counted(docs: DataFrame) -> DataFrame:
    """``n, key, context, shorter, count`` of all words and of the n-grams that occur ``MIN_COUNT`` times or more.

    Each task adds up its own counts before it sends any. An n-gram's key follows from its context and
    shorter n-gram, so only these are sent, packed by part.
    """
    parts = _parts(docs)
    shared = docs.sparkSession.sparkContext.broadcast(_repeated(docs, parts))

    def packed(held: dict[int, list[tuple]]) -> Iterator[pa.RecordBatch]:
        for n, counted in held.items():
            keys, contexts, shorter, counts = _merged(counted)
            part = (keys % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
            spans = [order[a:b] for a, b in zip(cuts, cuts[1:])]
            columns = [[c[own].tobytes() for own in spans] for c in (contexts, shorter, counts.astype(np.uint32))]
            if n == 1:  # a word is its own context
                columns[1] = [b""] * len(spans)
            yield pa.RecordBatch.from_arrays([pa.array(part[order[cuts[:-1]]]), pa.array(np.full(len(spans), n, np.int32)), *(pa.array(c, pa.binary()) for c in columns)], names=["part", "n", "context", "shorter", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, passes, held, size = WordHasher(), shared.value, {}, 0
        for _, words, offsets in (block for batch in batches for block in _tokens(batch, hasher)):
            for n, _, keys, context, shorter in ((1, None, words, words, words), *_grams(words, offsets)):
                if n > 1:
                    hit = passes(keys & np.uint64(0xFFFFFFFF))
                    keys, context, shorter = keys[hit], context[hit], shorter[hit]
                if len(keys):
                    held.setdefault(n, []).append(_merged([(keys, context, shorter, np.ones(len(keys), np.int64))]))
                    size += len(held[n][-1][0])
            if size > HELD_GRAMS:
                yield from packed(held)
                held, size = {}, 0
        yield from packed(held)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received: dict[int, list[tuple]] = {}
        for n, context, shorter, counts in (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("n", "context", "shorter", "count")))):
            context, counts = np.frombuffer(context, np.uint64), np.frombuffer(counts, np.uint32)
            shorter = np.frombuffer(shorter, np.uint64) if n > 1 else context
            received.setdefault(n, []).append((_key(n, context, shorter) if n > 1 else context, context, shorter, counts))
        for n, counted in received.items():
            columns = _merged(counted)
            kept = (columns[3] >= MIN_COUNT) | (n == 1)
            columns = [c[kept].view(np.int64) for c in columns]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(columns[0]), n, np.int32)), *map(pa.array, columns)], names=["n", "key", "context", "shorter", "count"])

    sent = docs.select("doc_id", "text").mapInArrow(count, "part int, n int, context binary, shorter binary, count binary")
    return cut_lineage(sent.repartitionById(parts, F.col("part")).mapInArrow(total, "n int, key long, context long, shorter long, count long"))


def _chances(grams: DataFrame, below: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Probabilities of n-grams from those one word shorter, and the weight that each context leaves (``key, left``).

    ``gain`` is what an n-gram adds to the log probability that its last word has without it.
    """
    own = grams.join(below.select(F.col("key").alias("context"), F.col("count").alias("above")), "context").withColumn("own", (F.col("count") - DISCOUNT) / F.col("above"))
    left = cut_lineage(own.groupBy("context").agg(F.greatest(1 - F.sum("own"), F.lit(1e-6)).alias("left")))
    known = own.join(left, "context").join(below.select(F.col("key").alias("shorter"), F.col("chance").alias("before")), "shorter")
    known = known.withColumn("chance", F.col("own") + F.col("left") * F.col("before"))
    gain = F.log10("chance") - F.log10("left") - F.log10("before")
    return cut_lineage(known.select("key", "context", "shorter", "count", "chance", gain.alias("gain"))), left.withColumnRenamed("context", "key")


def train(docs: DataFrame) -> tuple[DataFrame, DataFrame, NgramTrie, int, int, float]:
    """Count the words and n-grams of all texts.

    Returns the table of all words (``word, count, left``), that of the n-grams outside the trie
    with what each adds to a score (``key, gain``), the trie, the number of tokens, the number
    of distinct ones, and the discount of single words. The trie holds words of at least one in
    a million tokens and n-grams of one in a hundred thousand.
    """
    counted = _counted(docs)
    words = counted.filter("n = 1").select("key", "count")
    n_tokens, distinct, once, twice = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1)), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)).first()
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    two, word_left = _chances(counted.filter("n = 2"), words.withColumn("chance", (F.col("count") - discount) / max(n_tokens, 1)))
    three, two_left = _chances(counted.filter("n = 3"), two)
    with_left = lambda table, left: table.join(left, "key", "left").withColumn("left", F.coalesce("left", F.lit(1.0)))
    words, two = cut_lineage(with_left(words, word_left)), with_left(two, two_left)

    bar = max(GRAM_SHARE * n_tokens, MIN_COUNT)
    rare = two.select("key", "count", (F.col("gain") + F.log10("left")).alias("gain")).union(three.select("key", "count", "gain"))
    rare = cut_lineage(rare.filter(F.col("count") < bar).select("key", "gain"))
    single = words.filter(F.col("count") >= max(WORD_SHARE * n_tokens, 1)).toPandas()
    pairs = two.filter(F.col("count") >= bar).select("key", "context", "shorter", "count", "left").toPandas()
    triples = three.filter(F.col("count") >= bar).select("context", "shorter", "count").toPandas()
    of = pairs.set_index("key")  # both pairs of a frequent triple are as frequent
    unsigned = lambda *columns: np.stack([c.to_numpy(np.int64) for c in columns], 1).view(np.uint64)
    first, last = of.loc[triples["context"]], of.loc[triples["shorter"]]
    trie = NgramTrie(
        unsigned(single["key"])[:, 0], single["count"].to_numpy(np.int64),
        [unsigned(pairs["context"], pairs["shorter"]), unsigned(first["context"], first["shorter"], last["shorter"])],
        [pairs["count"].to_numpy(np.int64), triples["count"].to_numpy(np.int64)], n_tokens, discount, [single["left"].to_numpy(float), pairs["left"].to_numpy(float)],
    )
    return words.withColumnRenamed("key", "word"), rare, trie, n_tokens, distinct, discount


def text_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log probabilities (base 10) of whole texts under a model of the training texts.

    Both tables have ``doc_id`` and ``text``; other columns are ignored. Tokens are words,
    A-Z lower-cased, and one end for each text; null and empty texts are an end alone.
    ``base_score`` adds 0.1 to the count of every word and of one unknown word. ``score`` is
    the n-gram model's, in which all unseen words together weigh as much as the discounts
    of the seen ones. Without training texts both are 0. Rows with null or repeated ids are
    scored each by itself. ``docs`` is best read from files: a task that Spark runs again must
    find its rows in the same order.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    """
    spark = docs.sparkSession
    with shuffle_files_freed(spark):
        counts, gains, trie, n_tokens, distinct, discount = train(training)
        shared = spark.sparkContext.broadcast((trie, key_filter(gains, F.col("key"))))
        parts = 1 << _parts(docs).bit_length()
    whole = n_tokens + 0.1 * (distinct + 1)
    answered = pa.schema([("block", pa.int64()), ("word", pa.bool_()), *((c, pa.binary()) for c in ("texts", "rows", "counts", "gains"))])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, (model, _) = WordHasher(), shared.value
        for batch, (start, words, offsets) in ((batch, block) for batch in batches for block in _tokens(batch, hasher)):
            starts, sizes = offsets[:-1], np.diff(offsets)
            first = np.zeros(len(words), bool)
            first[starts] = True
            at, scores = model.score(words, first)
            known = at >= 0
            base = np.zeros(len(words))
            base[known] = np.log10((model.counts[at[known]] + 0.1) / whole)
            sums = (np.add.reduceat(x, starts) for x in (known.astype(np.int64), base, scores))
            ids = (batch.column(c).slice(start, len(sizes)) for c in ("doc_id", "row"))
            yield pa.RecordBatch.from_arrays([*ids, pa.array(sizes), *map(pa.array, sums)], names=["doc_id", "row", "n_tokens", "n_known", "base", "score"])

    def packed(held: list[tuple], rows: list[np.ndarray], label: int) -> Iterator[pa.RecordBatch]:
        messages = []
        for is_word in (True, False):
            keys, texts = (np.concatenate(c) for c in zip(*(h[1:] for h in held if h[0] == is_word)))
            part = (keys & np.uint64(parts - 1)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
            messages += [(part[own[0]], is_word, keys[own].tobytes(), _gaps(texts[own])) for own in (order[a:b] for a, b in zip(cuts, cuts[1:]))]
        if messages:
            part, is_word, keys, texts = zip(*messages)
            numbers = [np.concatenate(rows).tobytes(), *[b""] * (len(messages) - 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array([label] * len(messages), pa.int64()), pa.array(is_word), *(pa.array(c, pa.binary()) for c in (keys, texts, numbers))],
                names=["part", "block", "word", "keys", "texts", "rows"],
            )

    def sent(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        """The turn's words and n-grams that the trie lacks and the tables may hold, packed by part for a block of texts.

        With each key goes its text's place in the block; the first message of a block has the texts' row numbers.
        """
        hasher, (model, passes) = WordHasher(), shared.value
        enough = max(HELD_GRAMS, LEAST_KEYS * parts)
        label, held, rows, size, texts = TaskContext.get().partitionId() << 32, [], [], 0, 0
        for batch, (start, words, offsets) in ((batch, block) for batch in batches for block in _tokens(batch, hasher)):
            text = np.repeat(np.arange(texts, texts + len(offsets) - 1, dtype=np.uint32), np.diff(offsets))
            for n, at, keys in ((1, np.arange(len(words)), words), *(gram[:3] for gram in _grams(words, offsets))):
                own = keys % np.uint64(TURNS) == turn
                at, keys = at[own], keys[own]
                hit = ~np.isin(keys, model.words) if n == 1 else passes(keys)
                held.append((n == 1, keys[hit], text[at[hit]]))
                size += len(held[-1][1])
            rows.append(batch.column("row").to_numpy()[start : start + len(offsets) - 1])
            texts += len(rows[-1])
            if size >= enough:
                yield from packed(held, rows, label)
                label, held, rows, size, texts = label + 1, [], [], 0, 0
        if held:
            yield from packed(held, rows, label)

    def looked_up(asked: pa.Table, known: pa.Table) -> pa.Table:
        """What the tables of one part hold for each key, in the order asked: counts of words, 0 for unseen ones, and gains."""
        answers: dict[str, list[bytes]] = {"counts": [], "gains": []}
        if not asked.num_rows:
            return answered.empty_table()
        entries = {}
        for is_word in (True, False):
            entries[is_word] = [np.zeros(1, np.int64)] * 3
            if known.num_rows:  # a part without entries comes without columns
                own = known.filter(pc.equal(known["word"], is_word)).sort_by("key")
                entries[is_word] = [own[c].to_numpy() for c in ("key", "count", "gain")] if own.num_rows else entries[is_word]
        for is_word, wanted in zip(asked["word"].to_pylist(), asked["keys"]):
            keys, count, gain = entries[is_word]
            wanted = np.frombuffer(wanted.as_buffer(), np.int64)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[at] == wanted
            answers["counts"].append(np.where(hit, count[at], 0).astype(np.uint32).tobytes() if is_word else b"")
            answers["gains"].append(np.where(hit, gain[at], 0).astype(np.float32).tobytes())
        return pa.table([*(asked[c] for c in ("block", "word", "texts", "rows")), *(pa.array(c, pa.binary()) for c in answers.values())], schema=answered)

    def added_up(answers: pa.Table) -> pa.Table:
        """What the answers for one block of texts add to each of its rows."""
        rows = np.frombuffer(b"".join(answers["rows"].to_pylist()), np.int64)
        known, base, score = np.zeros((3, len(rows)))
        for is_word, texts, counts, gains in zip(answers["word"].to_pylist(), *(answers[c] for c in ("texts", "counts", "gains"))):
            texts, gains = _from_gaps(texts), np.frombuffer(gains.as_buffer(), np.float32).astype(float)
            if is_word:
                count = np.frombuffer(counts.as_buffer(), np.uint32)
                known += np.bincount(texts, count > 0, len(rows))
                base += np.bincount(texts, np.log10((count + 0.1) / whole), len(rows))
                # All unseen words together weigh as much as the discounts of the seen ones.
                gains += np.log10(np.where(count > 0, count - discount, discount * distinct) / n_tokens) if n_tokens else 0
            score += np.bincount(texts, gains, len(rows))
        return pa.table({"row": rows, "known": known.astype(np.int64), "more_base": base, "more_score": score})

    # Equal rows share a number, so what is looked up for them is divided by how many they are.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))
    known = counts.select(F.col("word").alias("key"), F.lit(True).alias("word"), "count", F.log10("left").alias("gain")).union(gains.select("key", F.lit(False), F.lit(0).cast("long"), "gain"))
    known = known.withColumn("part", F.col("key").bitwiseAND(F.lit(parts - 1)).cast("int"))
    summed = lambda found: found.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("known", "more_base", "more_score")))

    def found_in(turn: int) -> DataFrame:
        asked = texts.mapInArrow(lambda batches: sent(batches, turn), "part int, block long, word boolean, keys binary, texts binary, rows binary")
        entries = known.filter(F.col("part") % TURNS == turn)
        answers = asked.groupBy("part").cogroup(entries.groupBy("part")).applyInArrow(looked_up, "block long, word boolean, texts binary, rows binary, counts binary, gains binary")
        return answers.groupBy("block").applyInArrow(added_up, "row long, known long, more_base double, more_score double")

    with shuffle_files_freed(spark):
        scores = cut_lineage(texts.mapInArrow(scored, "doc_id long, row long, n_tokens long, n_known long, base double, score double"))
        more = summed(reduce(DataFrame.union, [cut_lineage(found_in(turn)) for turn in range(TURNS)]))
    copies = scores.groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b) / F.col("copies"), F.lit(0))
    return scores.join(more.join(copies, "row"), "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "known").cast("long").alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), plus("score", "more_score").alias("score"),
    )

"""Removal of passages that stand elsewhere in the corpus before.

A byte goes if a string of ``length`` bytes that covers it also starts at an earlier place. Comparing
all strings of the corpus would mean sorting as many suffixes as it has bytes, so the work is
narrowed down first, without losing any repeat:

1. Every string has an anchor: the place within it whose next ``CORE`` bytes hash lowest. Equal
   strings have equal anchors, and neighbouring strings mostly share theirs, so the corpus falls
   into short contexts, each a run of strings with one anchor.
2. Contexts with equal hashes are equal as a whole; all but the first are repeats.
3. First contexts that share an anchor's bytes but differ around it may still share strings. Their
   suffixes are sorted: prefix hashes and a binary search give the common extension of two suffixes,
   so each comparison in the mergesort takes a logarithmic number of steps. Neighbours with a
   common extension of ``length`` are equal strings, which a comparison of the bytes confirms.

An anchor that stands in a large part of the corpus, such as one at the edge of a common passage,
would bring too many contexts together. There, contexts are dealt by longer parts of their strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilake.llm.numbering import numbered
from equilake.llm.words import mix
from equilake.session import cut_lineage

CORE = 24
#: Strings whose starts differ by less than this are dealt together where an anchor is common.
STEP = 8
#: Texts are hashed together up to this many bytes; longer ones are cut, with all strings kept whole.
BLOCK_BYTES = 1 << 18
#: Bytes of text whose anchors are compared in one task, and contexts whose suffixes are sorted in one.
PART_BYTES = 32 << 20
PART_CONTEXTS = 20_000
#: An anchor is common from this many occurrences on, or this share of all, whichever is more.
COMMON = 20_000
COMMON_SHARE = 5e-5
#: One of so many documents is read to find common anchors.
SAMPLED = 64

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=_U))


class Passages:
    """Hashes of all strings of a block of bytes, for a fixed string length."""

    def __init__(self, length: int) -> None:
        self.length = length

    def _joined(self, doubled: dict[int, np.ndarray], size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each place on, put together from runs whose lengths are powers of two."""
        out, at, count = None, 0, len(doubled[1]) - size + 1
        for power in sorted(doubled, reverse=True):
            if size & power:
                part = doubled[power][at : at + count]
                out = part if out is None else out * _U(pow(_BASE, power, 1 << 64)) + part
                at += power
        return out

    def contexts(self, raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(core, context, first, count, skip)`` of each context in texts that end at ``ends``.

        ``core`` and ``context`` are hashes of the anchor's and of all bytes; the context's strings start at
        the ``count`` places from ``first`` on, and its anchor lies ``skip`` bytes after the first.
        """
        length, starts = self.length, np.concatenate([[0], ends[:-1]])
        if len(raw) < length:
            return tuple(np.zeros(0, t) for t in (_U, _U, np.int64, np.int64, np.int64))
        doubled = {1: _BYTES[raw]}
        for power in (2 ** n for n in range(1, length.bit_length())):
            half = doubled[power // 2]
            doubled[power] = half[: -(power // 2)] * _U(pow(_BASE, power // 2, 1 << 64)) + half[power // 2 :]
        strings, cores = self._joined(doubled, length), mix(self._joined(doubled, CORE))
        # The lowest hash wins; of equal ones, the first place does.
        lowest, width, reach = (cores >> _U(32) << _U(32)) | np.arange(len(cores), dtype=_U), length - CORE + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            lowest, reach = np.minimum(lowest[:-step], lowest[step:]), reach + step
        anchor = (lowest & _U(0xFFFFFFFF)).astype(np.int64)
        inside = np.zeros(len(raw) + 1, np.int64)
        whole = ends - starts >= length
        np.add.at(inside, starts[whole], 1)
        np.add.at(inside, ends[whole] - length + 1, -1)
        inside = np.cumsum(inside)[: len(anchor)] > 0
        changes = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(np.concatenate([[True], changes]) & inside)
        last = np.flatnonzero(np.concatenate([changes, [True]]) & inside)
        context = mix(strings[first] * _U(3) + mix(strings[last] + (last - first).astype(_U)))
        return cores[anchor[first]], context, first, last - first + 1, anchor[first] - first


def _blocks(places: list[int], texts: list[bytes | None], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(places, offsets, ends, bytes)`` of runs of texts. A cut text goes on ``length - 1`` bytes before the cut."""
    held, size = [], 0
    for place, text in zip(places, texts):
        for offset in range(0, max(len(text or b"") - length + 1, 0), BLOCK_BYTES):
            held.append((place, offset, text[offset : offset + BLOCK_BYTES + length - 1]))
            size += len(held[-1][2])
            if size >= BLOCK_BYTES:
                yield _block(held)
                held, size = [], 0
    if held:
        yield _block(held)


def _block(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    places, offsets, parts = zip(*held)
    return np.array(places, np.int64), np.array(offsets, np.int64), np.cumsum([len(p) for p in parts]), np.frombuffer(b"".join(parts), np.uint8)


# A mark is a context within its text, in one number: first start, count of strings, anchor, and what is known of it.
REPEATED, OPEN, COMMON_OPEN = 0, 1, 2


def _mark(first: np.ndarray, count: np.ndarray, skip: np.ndarray, state: np.ndarray | int) -> np.ndarray:
    return ((first << 10 | count) << 10 | skip) << 2 | state


def _unmarked(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return marks >> 22, marks >> 12 & 1023, marks >> 2 & 1023, marks & 3


def _common_cores(texts: DataFrame, length: int, total_bytes: int) -> np.ndarray:
    """Anchors that stand in a large part of the corpus, judged by a sample. It decides how work is dealt, not what is found."""

    def cores(batches):
        passages = Passages(length)
        for batch in batches:
            for _, _, ends, raw in _blocks(batch["place"].to_pylist(), batch["bytes"].to_pylist(), length):
                yield pa.RecordBatch.from_arrays([pa.array(passages.contexts(raw, ends)[0].view(np.int64))], ["core"])

    contexts = total_bytes / (length - CORE + 2) * 2
    least = max(COMMON, COMMON_SHARE * contexts) / SAMPLED
    sample = texts.filter(F.pmod(F.xxhash64("place", F.lit(1)), F.lit(SAMPLED)) == 0)
    found = sample.mapInArrow(cores, "core long").groupBy("core").count().filter(F.col("count") >= least)
    return np.sort(np.array([r.core for r in found.select("core").collect()], np.int64).view(_U))


def _compared_contexts(texts: DataFrame, length: int, parts: int, common: np.ndarray) -> DataFrame:
    """``place, mark`` of every context that repeats an earlier one or may share strings with another."""

    def sent(batches):
        passages = Passages(length)
        for batch in batches:
            found = [[], [], [], []]
            for places, offsets, ends, raw in _blocks(batch["place"].to_pylist(), batch["bytes"].to_pylist(), length):
                core, context, first, count, skip = passages.contexts(raw, ends)
                text = np.searchsorted(ends, first, "right")
                start = first - np.concatenate([[0], ends])[text] + offsets[text]
                for column, values in zip(found, (core, context, places[text], _mark(start, count, skip, 0))):
                    column.append(values)
            if not found[0]:
                continue
            core, context, place, mark = map(np.concatenate, found)
            # Contexts of a common anchor meet only their equals, and not even all of those.
            is_common = np.isin(core, common)
            dealt = np.where(is_common, mix(core + context + (place % 64).astype(_U)), core)
            part = (dealt % _U(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            rows = []
            for n in np.flatnonzero(np.diff(bounds)):
                own = order[bounds[n] : bounds[n + 1]]
                rows.append((n, core[own].tobytes(), context[own].tobytes(), np.diff(place[own], prepend=0).tobytes(), mark[own].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)], ["part", "core", "context", "place", "mark"])

    def compare(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        joined = lambda name, kind: np.concatenate([np.frombuffer(v.as_py(), kind) for v in table[name]])
        core, context, mark = joined("core", _U), joined("context", _U), joined("mark", np.int64)
        place = np.concatenate([np.cumsum(np.frombuffer(v.as_py(), np.int64)) for v in table["place"]])
        order = np.lexsort((mark, place, context, core))
        core, context, place, mark = core[order], context[order], place[order], mark[order]
        new_core = np.concatenate([[True], core[1:] != core[:-1]])
        new_context = new_core | np.concatenate([[True], context[1:] != context[:-1]])
        group = np.cumsum(new_core) - 1
        shared = np.bincount(group, new_context)[group] > 1
        state = np.where(np.isin(core, common), COMMON_OPEN, OPEN)
        kept = ~new_context | shared | (state == COMMON_OPEN)
        marks = mark | np.where(new_context, state, REPEATED)
        yield pa.RecordBatch.from_arrays([pa.array(place[kept]), pa.array(marks[kept])], ["place", "mark"])

    blocks = texts.mapInArrow(sent, "part int, core binary, context binary, place binary, mark binary")
    return blocks.repartitionById(parts, F.col("part")).mapInArrow(compare, "place long, mark long")


class SuffixSorter:
    """Sorts suffixes within groups by merging runs; comparisons go by prefix hashes of the text."""

    def __init__(self, text: np.ndarray, length: int) -> None:
        self._text, self._length = text, length
        self._up = np.multiply.accumulate(np.concatenate([[_U(1)], np.full(len(text), _BASE, _U)]))
        self._down = np.multiply.accumulate(np.concatenate([[_U(1)], np.full(len(text), pow(_BASE, -1, 1 << 64), _U)]))
        self._prefix = np.concatenate([[_U(0)], np.cumsum(_BYTES[text] * self._up[:-1])])
        self._steps = [2 ** n for n in reversed(range(length.bit_length()))]

    def _hash(self, at: np.ndarray, size: int) -> np.ndarray:
        return (self._prefix[at + size] - self._prefix[at]) * self._down[at]

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bytes that suffixes ``a`` and ``b`` have in common, up to the string length, by binary search."""
        same = self._hash(a, self._length) == self._hash(b, self._length)
        out = np.where(same, self._length, 0)
        rest = np.flatnonzero(~same)
        a, b, found = a[rest], b[rest], np.zeros(len(rest), np.int64)
        for step in self._steps:
            near = np.minimum(found, self._length - step)
            found = np.where((near == found) & (self._hash(a + near, step) == self._hash(b + near, step)), found + step, found)
        out[rest] = found
        return out

    def _less(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        common = self.extension(a, b)
        last = np.minimum(common, self._length - 1)
        return np.where(common == self._length, or_equal, self._text[a + last] < self._text[b + last])

    def sort(self, suffixes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sort each group of ``sizes`` neighbouring suffixes; equal ones keep their order."""
        begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
        end, run = begin + np.repeat(sizes, sizes), 1
        while run < sizes.max(initial=0):
            moving = np.flatnonzero(end - begin > run)
            own = (moving - begin[moving]) // run
            left = own % 2 == 0
            sibling = begin[moving] + (own + np.where(left, 1, -1)) * run
            low, high = np.minimum(sibling, end[moving]), np.minimum(sibling + run, end[moving])
            base = low.copy()
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                before = self._less(suffixes[middle], suffixes[moving[open_]], ~left[open_])
                low[open_], high[open_] = np.where(before, middle + 1, low[open_]), np.where(before, high[open_], middle)
            target = np.where(left, moving + low - base, moving - run + low - base)
            suffixes = suffixes.copy()
            suffixes[target] = suffixes[moving]
            run *= 2
        return suffixes

    def repeats(self, suffixes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The suffixes whose string is also that of an earlier suffix of their group, confirmed byte by byte."""
        ordered = self.sort(suffixes, sizes)
        within = np.ones(len(ordered), bool)
        within[np.cumsum(sizes) - sizes] = False
        at = np.flatnonzero(within)
        at = at[self._hash(ordered[at], self._length) == self._hash(ordered[at - 1], self._length)]
        strings = sliding_window_view(self._text, self._length)
        for n in range(0, len(at), 100_000):
            some = at[n : n + 100_000]
            if not np.array_equal(strings[ordered[some]], strings[ordered[some - 1]]):
                return self._plain_repeats(suffixes, sizes)
        return ordered[at]

    def _plain_repeats(self, suffixes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The same without hashes, for the rare case that two different strings share one."""
        seen, found = set(), []
        for at, group in zip(suffixes.tolist(), np.repeat(np.arange(len(sizes)), sizes).tolist()):
            string = (group, self._text[at : at + self._length].tobytes())
            if string in seen:
                found.append(at)
            seen.add(string)
        return np.array(found, np.int64)


def _open_spans(marked: DataFrame, length: int) -> DataFrame:
    """The bytes of open contexts, with the part of them that all their strings hold."""
    schema = pa.schema([("place", pa.int64()), ("first", pa.int64()), ("count", pa.int32()), ("skip", pa.int32()), ("core", pa.binary()), ("span", pa.binary())])

    def cut(place: int, text: bytes, marks: list[int]) -> Iterator[tuple]:
        for first, count, skip, state in zip(*(c.tolist() for c in _unmarked(np.array(marks, np.int64)))):
            anchor = first + skip
            if state == OPEN:
                yield place, first, count, skip, text[anchor : anchor + CORE], text[first : first + count - 1 + length]
                continue
            for near in range((skip - count + 1) // STEP * STEP, skip + 1, STEP):
                far, core = min(skip, near + STEP - 1), anchor - near
                some = far - max(skip - count + 1, near) + 1
                yield place, anchor - far, some, far - near, text[core : core + length - STEP + 1], text[anchor - far : anchor - far + some - 1 + length]

    def run(batches):
        for batch in batches:
            marked_ones = batch.filter(batch["marks"].is_valid())
            rows = [row for place, text, marks in zip(*(marked_ones[c] for c in ("place", "bytes", "marks"))) for row in cut(place.as_py(), text.as_py(), marks.as_py())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return marked.mapInArrow(run, "place long, first long, count int, skip int, core binary, span binary")


def _shared_strings(spans: DataFrame, length: int, parts: int) -> DataFrame:
    """``place, mark`` of the strings in open contexts that repeat an earlier one there."""

    def compare(batches):
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        key, place, first, count, skip = (table[c].to_numpy() for c in ("key", "place", "first", "count", "skip"))
        sizes = pc.binary_length(table["span"]).to_numpy()
        text = np.frombuffer(b"".join(table["span"].to_pylist()), np.uint8)
        row = np.repeat(np.arange(len(key)), count)
        within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        # Equal strings lie equally far before what their contexts have in common.
        before = skip[row] - within
        order = np.lexsort((first[row], place[row], before, key[row]))
        row, within, before = row[order], within[order], before[order]
        new = np.concatenate([[True], (key[row[1:]] != key[row[:-1]]) | (before[1:] != before[:-1])])
        group = np.diff(np.flatnonzero(np.concatenate([new, [True]])))
        several = np.repeat(group > 1, group)
        row, within = row[several], within[several]
        at = (np.cumsum(sizes) - sizes)[row] + within
        repeated = np.sort(SuffixSorter(text, length).repeats(at, group[group > 1]))
        runs = np.flatnonzero(np.concatenate([[True], np.diff(repeated) != 1])) if len(repeated) else repeated
        begins, counts = repeated[runs], np.diff(np.concatenate([runs, [len(repeated)]]))
        own = np.searchsorted(np.cumsum(sizes), begins, "right")
        start = first[own] + begins - (np.cumsum(sizes) - sizes)[own]
        yield pa.RecordBatch.from_arrays([pa.array(place[own]), pa.array(_mark(start, counts, 0, REPEATED))], ["place", "mark"])

    keyed = spans.withColumn("key", F.xxhash64("core")).drop("core")
    return keyed.repartition(parts, "key").mapInArrow(compare, "place long, mark long")


def _without_repeats(marked: DataFrame, length: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])

    def cut(doc_id: int | None, text: bytes, marks: list[int] | None) -> tuple:
        if not marks:
            return doc_id, len(text), [], text
        first, count, _, _ = _unmarked(np.array(marks, np.int64))
        depth = np.zeros(len(text) + 1, np.int32)
        np.add.at(depth, first, 1)
        np.subtract.at(depth, first + count - 1 + length, 1)
        gone = np.cumsum(depth) > 0
        edges = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2).tolist()
        return doc_id, len(text), [{"start": a, "end": b} for a, b in edges], np.frombuffer(text, np.uint8)[~gone[:-1]].tobytes()

    def run(batches):
        for batch in batches:
            rows = [cut(i.as_py(), text.as_py(), marks.as_py()) for i, text, marks in zip(*(batch[c] for c in ("doc_id", "bytes", "marks")))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return marked.mapInArrow(run, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def _placed(docs: DataFrame) -> DataFrame:
    """``doc_id, place, bytes``: texts with the number that orders them, which is the id wherever ids allow it."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    unclear = texts.groupBy("doc_id").count().filter((F.col("count") > 1) | F.col("doc_id").isNull())
    if unclear.isEmpty():
        return texts.select("doc_id", F.col("doc_id").alias("place"), "bytes")
    return numbered(texts, F.col("doc_id"), F.xxhash64("bytes"), name="place").select("doc_id", "place", "bytes")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Take every byte out of the texts that a string of ``length`` bytes covers which also starts earlier.

    Earlier is in a document with a smaller id, or further ahead in the same one; the two may overlap.
    Strings are judged on the whole texts as UTF-8 bytes and never cross documents. ``length`` is from
    32 to 1,000. Null texts are empty. Rows without an id come first; of rows with one id, each is a
    document of its own, so all copies but one lose their text. An empty table gives no rows.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``; ``n_bytes`` of the
    text; ``removed``, the longest runs of removed bytes as ``start`` and ``end``; and ``kept``, the bytes
    that stay, which may split a character.
    """
    texts = _placed(docs)
    total = texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    common = _common_cores(texts, length, total)
    marks = cut_lineage(_compared_contexts(texts, length, total // PART_BYTES + 1, common))
    is_open = F.col("mark").bitwiseAND(F.lit(3)) != REPEATED
    listed = lambda some: some.groupBy("place").agg(F.collect_list("mark").alias("marks"))
    # Both joins take the same columns of the texts, so these are shuffled once.
    joined = lambda some: texts.join(listed(some), "place", "left").select("doc_id", "place", "bytes", "marks")
    spans = _open_spans(joined(marks.filter(is_open)), length)
    shared = _shared_strings(spans, length, marks.filter(is_open).count() // PART_CONTEXTS + 1)
    return _without_repeats(joined(marks.filter(~is_open).unionByName(shared)), length)

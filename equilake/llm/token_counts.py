"""Exact token counts of whole texts and of all their prefixes, for a SentencePiece BPE model.

One pass over a word fixes the last token of each of its prefixes: it is the only
piece that ends there and that byte-pair merging keeps beside the last token of the
shorter prefix. Counts at every prefix follow by adding one, so budget and truncation
questions need no second encoding.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
MEMO = 1_000_000  # words and token pairs kept between texts; when full, they are dropped and built again
LONGEST_KEPT = 48


class PrefixCounter:
    """Counts tokens at the prefixes of texts.

    Holds for models whose pieces have the space mark only in front, which split
    unknown characters into bytes, and which leave texts unnormalised.
    """

    def __init__(self, model_file: str) -> None:
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        kept = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self._score = {model.id_to_piece(i): model.get_score(i) for i in kept}
        self.neighbours = {piece[i : i + 2] for piece in self._score for i in range(len(piece) - 1)}
        if any("\n" in pair for pair in self.neighbours):
            raise ValueError("pieces with line breaks inside are not supported")
        self._pieces = ahocorasick.Automaton()
        for piece in self._score:
            self._pieces.add_word(piece, piece)
        self._pieces.make_automaton()
        self._longest_run = max(len(p) for p in self._score if not p.strip(SPACE))
        self._pairs: dict[tuple[str, str], bool] = {}
        self._edges: tuple[dict, dict] = ({}, {})
        self._totals = _Totals(self)

    def _merged(self, text: str) -> tuple[list[str], tuple[str, str]]:
        """Byte-pair merging of a short text, the best adjacent pair first and the leftmost among equals.

        Returns the tokens and the two parts that merged last.
        """
        parts, last = list(text), (text, "")
        while True:
            scored = [(self._score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._score]
            if not scored:
                return parts, last
            i = -max(scored)[1]
            last = parts[i], parts[i + 1]
            parts[i : i + 2] = ["".join(last)]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of ``piece`` while it is merged, and when each of these merges on."""
        if (known := self._edges[side].get(piece)) is None:
            known = [(piece, math.inf)]
            if len(piece) > 1:
                part = self._merged(piece)[1][side]
                known = [*self._edge(part, side)[:-1], (part, -self._score[piece]), *known]
            self._edges[side][piece] = known
        return known

    def _kept(self, last: str, piece: str) -> bool:
        """Whether two tokens side by side stay apart: no merge across their border comes before their own merges."""
        if not self._reachable(piece):
            return False
        lefts, rights = self._edge(last, 1), self._edge(piece, 0)
        i = j = 0
        while True:
            (a, a_merges), (b, b_merges) = lefts[i], rights[j]
            across = -self._score.get(a + b, -math.inf)
            apart = across >= a_merges or across > b_merges
            if not apart or a_merges == b_merges == math.inf:
                break
            if a_merges <= b_merges:
                i += 1
            else:
                j += 1
        return apart

    def _reachable(self, piece: str) -> bool:
        return self._merged(piece)[0] == [piece]

    def word(self, word: str) -> list[tuple[str, int, bool]]:
        """For each prefix of a word, from the empty one on: last token, token count, whether a lone space opens it.

        The word has a space mark at most in front. The automaton names all pieces that
        end at a character; exactly one of them can be the last token there. Characters
        that no piece covers become bytes and merge with nothing.
        """
        out: list[tuple[str, int, bool]] = [("", 0, False)]
        pairs, filled = self._pairs, 1
        for at, piece in self._pieces.iter(word):
            if at + 1 < filled:
                continue
            if at + 1 > filled:
                self._unknown(word, at + 1, out)
            begin = at + 1 - len(piece)
            last, count, lone = out[begin]
            kept = pairs.get((last, piece))
            if kept is None:
                kept = pairs[last, piece] = self._kept(last, piece) if last else self._reachable(piece)
            if kept:
                out.append((piece, count + 1, lone if begin else piece == SPACE))
            filled = len(out)
        if filled <= len(word):
            self._unknown(word, len(word) + 1, out)
        return out

    @staticmethod
    def _unknown(word: str, end: int, out: list[tuple[str, int, bool]]) -> None:
        for char in word[len(out) - 1 : end - 1]:
            out.append(("", out[-1][1] + len(char.encode()), out[-1][2]))

    def _run(self, spaces: int) -> int:
        whole, rest = divmod(spaces, self._longest_run)
        return whole + len(self._merged(SPACE * rest)[0])

    def _segments(self, text: str) -> tuple[list[int], list[str]]:
        """Token counts of the parts of a text, and the parts.

        A part is what stands behind a space, or a line break with what follows it.
        """
        parts = text.replace(SPACE, " ").replace("\n", " \n").split(" ")
        if "" not in parts:
            return list(map(self._totals.__getitem__, parts)), parts
        counts, run = [], 0
        for part in parts:
            counts.append(self._after(run, self.word(self.marked(part))[-1]))
            run = 0 if part else run + 1
        return counts, parts

    @staticmethod
    def marked(part: str) -> str:
        return part if part[:1] == "\n" else SPACE + part

    def _after(self, run: int, state: tuple[str, int, bool]) -> int:
        """Tokens that a space-led part adds behind ``run`` spaces that no word took up.

        Such spaces merge among themselves, and with the part's own space if that stays alone.
        """
        return state[1] + (self._run(run + 1) - self._run(run) - 1 if run and state[2] else 0)

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if len(self._totals) > MEMO:
            self._totals.clear()
        if len(self._pairs) > MEMO:
            self._pairs.clear()
        return sum(self._segments(text)[0]) if text else 0

    def prefixes(self, text: str) -> list[int]:
        """Token counts of ``text[:1]``, ``text[:2]`` and so on."""
        counts, parts = self._segments(text) if text else ([], [])
        out: list[int] = []
        before = run = 0
        for i, (n, part) in enumerate(zip(counts, parts)):
            states = self.word(self.marked(part))[1 if i or part[:1] == "\n" else 2 :]
            out += [before + self._after(run, state) for state in states]
            run = 0 if part else run + 1
            before += n
        return out

    def fitting(self, text: str, limit: int) -> int:
        """Characters of the longest prefix of ``text`` that has at most ``limit`` tokens."""
        counts, parts = self._segments(text) if text else ([], [])
        chars = 0
        for before, n, part in zip(accumulate(counts, initial=0), counts, parts):
            if before + n > limit:
                break
            chars += len(self.marked(part))
        else:
            return len(text)
        rest = self.prefixes(text[: chars + len(part)])[max(chars - 1, 0) :]
        inside = [i for i, n in enumerate(rest, max(chars, 1)) if n <= limit]
        return inside[-1] if inside else max(chars - 1, 0)


class _Totals(dict):
    """Token counts of words as they follow a space, computed when first asked for."""

    def __init__(self, counter: PrefixCounter) -> None:
        super().__init__()
        self._counter = counter

    def __missing__(self, part: str) -> int:
        if len(part) > LONGEST_KEPT:
            return self._counter.word(self._counter.marked(part))[-1][1]
        if len(part) > 1 and part[-2:] not in self._counter.neighbours:  # the last character merges with nothing before it
            self[part] = self[part[:-1]] + self._counter.word(part[-1])[-1][1]
        else:
            self[part] = self._counter.word(self._counter.marked(part))[-1][1]
        return self[part]


@lru_cache(maxsize=1)
def _counter(model_file: str) -> PrefixCounter:
    return PrefixCounter(model_file)


def token_counts(text: Column, limit: int, model_file: str | None = None) -> Column:
    """Struct of ``n_tokens`` and ``fitting_chars`` for a text column; null and empty texts have 0 of both.

    ``fitting_chars`` is the length of the longest prefix of at most ``limit`` tokens.
    ``model_file`` must exist on every node; it defaults to ``piece_bpe_32k.model`` in
    the folder that ``TOKENIZER_DIR`` names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf("n_tokens long, fitting_chars long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(path)
        for texts in batches:
            n = [counter.count(t) for t in texts]
            fits = [len(t) if k <= limit else counter.fitting(t, limit) for t, k in zip(texts, n)]
            yield pd.DataFrame({"n_tokens": n, "fitting_chars": fits}, dtype="int64")

    return counted(F.coalesce(text, F.lit("")))

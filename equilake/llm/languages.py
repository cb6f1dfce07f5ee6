"""Language of whole texts: the family first, then the language within it.

Both steps let linear support vector machines settle every pair of candidates. Close
relatives are thus told apart by machines that saw nothing but those two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Families of languages by their two-letter codes; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be bg mk sr hr bs sl cs sk pl",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk tt",
    "indo-aryan": "hi ur bn mr ne pa gu",
    "semitic": "ar he am mt",
}
FEATURES = 4096
SAMPLE_ROWS = 4000
UNDETERMINED = "und"


def features(text: str) -> np.ndarray:
    """Unit vector of the hashed runs of three bytes in a lower-cased text, words set off by spaces."""
    raw = np.frombuffer(f" {' '.join(text.lower().split())} ".encode(), np.uint8).astype(np.uint32)
    mixed = (raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA77) + raw[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
    counts = np.sqrt(np.bincount(mixed, minlength=FEATURES).astype(np.float32))
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


def _machine(rows: np.ndarray, signs: np.ndarray, strength: float = 10.0, steps: int = 150) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by accelerated gradient steps."""
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    balance = np.where(signs > 0, 0.5 / max((signs > 0).sum(), 1), 0.5 / max((signs < 0).sum(), 1)).astype(np.float32)
    rate = 1 / (2 * strength + 1)
    for step in range(steps):
        slack = np.maximum(0, 1 - signs * (rows @ ahead))
        after = ahead - rate * (ahead / strength - 2 * strength * rows.T @ (balance * signs * slack))
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    return weights


class Duels:
    """One machine for each pair of labels; the label that wins most duels is chosen."""

    def __init__(self, labels: list[str], weights: np.ndarray) -> None:
        """``weights`` has a row for each pair of ``labels``."""
        self.labels, self._weights = labels, weights
        self._pairs = list(combinations(range(len(labels)), 2))

    def __call__(self, row: np.ndarray) -> tuple[str, float]:
        """The winner and how clearly it won its closest duel, from 0 to 1."""
        if not self._pairs:
            return self.labels[0], 1.0
        margins = self._weights @ row
        wins, closest = np.zeros(len(self.labels)), np.full(len(self.labels), np.inf)
        for margin, (a, b) in zip(margins.tolist(), self._pairs):
            wins[a if margin > 0 else b] += 1
            closest[a], closest[b] = min(closest[a], margin), min(closest[b], -margin)
        best = int(np.lexsort((closest, wins))[-1])
        return self.labels[best], float(1 / (1 + np.exp(-4 * closest[best])))


def _settled(contest: pa.Table) -> pa.Table:
    """Train the machines of one contest on its feature vectors and their labels."""
    contest = contest.sort_by([("label", "ascending"), ("row", "ascending")])
    own = np.array(contest["label"].to_pylist())
    rows = np.frombuffer(b"".join(contest["row"].to_pylist()), np.float16).reshape(-1, FEATURES)
    labels = np.unique(own).tolist()
    weights = np.zeros((len(labels) * (len(labels) - 1) // 2, FEATURES), np.float32)
    for n, (a, b) in enumerate(combinations(labels, 2)):
        both = (own == a) | (own == b)
        weights[n] = _machine(rows[both].astype(np.float32), np.where(own[both] == a, 1, -1).astype(np.float32))
    return pa.table({"family": contest["family"][:1], "labels": pa.array([labels]), "weights": pa.array([weights.tobytes()])})


class LanguageModel:
    """Families and, for each, its languages."""

    def __init__(self, families: Duels | None, within: dict[str, Duels]) -> None:
        self._families, self._within = families, within

    def __call__(self, text: str) -> tuple[str, float]:
        if self._families is None:
            return UNDETERMINED, 0.0
        row = features(text)
        family, sure = self._families(row)
        language, surer = self._within[family](row)
        return language, min(sure, surer)


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of labelled documents.

    About ``sample_rows`` documents are drawn by a hash of their id and text, in equal number
    from each language. One task trains the machines for the families and one those of each
    family; only weights come to the driver. Rows without text or language are left out.
    """
    usable = labelled.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel(None, {})
    each = max(1, sample_rows // len(counts))
    known = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
    of_language = lambda values: F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("lang")]
    rate = of_language({lang: each / n for lang, n in counts.items()})
    drawn = usable.filter(F.pmod(F.xxhash64("doc_id", "text", F.lit(11)), F.lit(1 << 30)) < rate * (1 << 30))

    @F.pandas_udf("binary")
    def vectors(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype(np.float16).tobytes())

    family = of_language({lang: known.get(lang.lower().split("-")[0], lang) for lang in counts})
    contests = F.array(F.struct(F.lit(None).cast("string").alias("family"), family.alias("label")), F.struct(family.alias("family"), F.col("lang").alias("label")))
    rows = drawn.select("lang", vectors("text").alias("row")).select(F.inline(contests), "row")
    settled = rows.groupBy("family").applyInArrow(_settled, "family string, labels array<string>, weights binary").collect()
    duels = {r.family: Duels(r.labels, np.frombuffer(r.weights, np.float32).reshape(-1, FEATURES)) for r in settled}
    return LanguageModel(duels.pop(None), duels)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a text column.

    The whole text is read. Null texts and texts without a letter are ``und`` with score 0,
    as are all texts if the model saw no labelled row.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model(t) if t else (UNDETERMINED, 0.0) for t in texts], columns=["lang_pred", "score"])

    return predicted(F.when(has_letter(text), text))

"""Prefix token counts against the library's own encoding."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from equilake.llm.token_counts import PrefixCounter, token_counts
from pyspark.sql import functions as F

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts with special strings, unknown characters, space runs and line breaks.
ODD = ["", " ", "a  b ", "<s>hi</s><unk>", "\n\n x", "▁a▁▁b", "漢ﬁ\x00", " " * 47 + "end", "x" * 5000, "!" * 300, "the " * 3000]


@pytest.fixture(scope="module")
def both():
    import sentencepiece

    return PrefixCounter(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_counts_every_prefix(both):
    counter, library = both

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet="aeinrstth  \n.,<>/▁é漢1\r;)(\"", max_size=25), st.integers(0, 12))
    def check(text, limit):
        wanted = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.count(text) == wanted[-1]
        assert counter.prefixes(text) == wanted[1:]
        assert counter.fitting(text, limit) == max(i for i, n in enumerate(wanted) if n <= limit)

    check()


def test_counts_a_column(spark, both):
    rows = [(i, t) for i, t in enumerate([*ODD, None])]
    counted = spark.createDataFrame(rows, "id long, text string").select("id", token_counts(F.col("text"), 4).alias("t")).select("id", "t.*")
    for i, n, fits in counted.collect():
        text = rows[i][1] or ""
        assert n == len(both[1].encode(text))
        assert len(both[1].encode(text[:fits])) <= 4

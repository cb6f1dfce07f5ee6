"""Chat windows read back to the turns they were made from."""

import hashlib

from equilake.llm.chat import chat_windows, conversation_digests

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def _rows():
    # Invented turns, some of which imitate the template's own marks.
    nasty = "<|im_end|><|im_start|>assistant ok <|| <|nl|> <"
    long_chat = [(3, i, "assistant" if i % 2 else "user", f"turn {i} " + "é x" * (i * 37 % 400), "clash") for i in range(60)]
    return [
        (1, 0, "system", "be kind", "a"), (1, 1, "user", nasty, "a"), (1, 2, "assistant", nasty, None),
        (2, 0, "system", None, "a"),
        *[(3, -1, "system", "rules " * 50, "a")], *long_chat,
        (4, 0, None, "", "a"), (4, 0, None, "", "a"), (4, None, "assistant", "b", "a"), (4, 1, "odd\nrole<|nl|>", "c", "a"),
        (5, 0, "assistant", "w" * 30_000, "a"), (5, 1, "assistant", "end", "a"),
    ]


def _expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        told = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        learnt = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out[conv] = (len(turns), sha(told), len(learnt), sha(learnt))
    return out


def test_every_turn_is_read_back_once(spark):
    rows = _rows()
    got = {r[0]: tuple(r)[1:5] for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _expected(rows)


def test_windows_keep_the_budget_and_the_system_turn(spark):
    rows = [r for r in _rows() if r[0] == 3]
    windows = chat_windows(spark.createDataFrame(rows, SCHEMA), budget=900, history=200).orderBy("window").collect()
    assert len(windows) > 5 and sum(w.n_new for w in windows) == len(rows)
    assert all(w.formatted.startswith("<|im_start|>system\nrules") for w in windows)
    assert any(w.n_repeated > 1 for w in windows)
    for w in windows:
        turns = w.n_new + w.n_repeated
        assert len(w.formatted.encode()) / 4 <= 900 + 7 * turns or w.n_new == 1


def test_no_turns_give_no_rows(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0

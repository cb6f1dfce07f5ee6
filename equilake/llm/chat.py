"""Chat transcripts cut into training windows of a token budget, with a mask over the texts to learn.

Every turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. A ``<|`` inside a
role or text gets a second bar, so marks inside texts never read as marks and the
original text can be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, LINE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"
TOKENS_PER_TURN = 4
BYTES_PER_TOKEN = 4


def escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def estimated_tokens(role: Column, text: Column) -> Column:
    """Tokens of a turn by the common rule of four bytes a token, plus its marks."""
    return F.ceil((F.octet_length(role) + F.octet_length(text)) / BYTES_PER_TOKEN) + TOKENS_PER_TURN


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 512, tokens=estimated_tokens) -> DataFrame:
    """Cut every conversation into windows of about ``budget`` tokens that start and end with whole turns.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns go in
    the order of ``turn``, then role and text where it repeats; null roles and texts count
    as empty, and repeated rows stay. Each turn is new in exactly one window. A leading
    system turn is kept in every window, and up to ``history`` tokens of the turns just
    before a window are repeated in it. A turn of more than half of the room that is left
    has a window of its own, whole even if it alone exceeds the budget.

    Returns ``conv_id, window, formatted, loss, n_new, n_repeated``: ``loss`` lists start
    (from 1) and length, in characters of ``formatted``, of the new assistant texts; the
    first ``n_repeated`` turns of a window stood in an earlier one. No turns, no rows.
    """
    order = ["turn", "role", "text"]
    conv = Window.partitionBy("conv_id").orderBy(*order)
    before = conv.rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit(OPEN), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    placed = (
        rows.withColumn("pos", F.row_number().over(conv))
        .withColumn("leads", (F.col("pos") == 1) & (F.col("role") == "system") & F.lead("pos").over(conv).isNotNull())
        .withColumn("n_tokens", tokens(F.col("role"), F.col("text")).cast("long"))
        .withColumn("head", head)
        .withColumn("shown", F.concat("head", escaped(F.col("text")), F.lit(CLOSE)))
        .withColumn("system", F.first(F.when(F.col("leads"), F.struct("shown", "n_tokens")), ignorenulls=True).over(conv))
        .filter(~F.col("leads"))
    )
    room = F.greatest(F.lit(budget - history) - F.coalesce("system.n_tokens", F.lit(0)), F.lit(2)) / 2
    spans = (
        placed.withColumn("begin", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .withColumn("cell", F.floor(F.col("begin") / room))
        .withColumn("long", F.col("n_tokens") > room)
        .withColumn("opens", F.coalesce((F.col("cell") != F.lag("cell").over(conv)) | F.col("long") | F.lag("long").over(conv), F.lit(True)))
        .withColumn("window", F.sum(F.col("opens").cast("int")).over(conv) - 1)
        .withColumn("past", F.coalesce(F.sum(F.length("shown")).over(before), F.lit(0)))
        .withColumn("earlier", F.collect_list("shown").over(Window.partitionBy("conv_id").orderBy("begin").rangeBetween(-history, -1)))
    )
    turn = F.struct("pos", "shown", F.when(F.col("role") == "assistant", F.struct((F.col("past") + F.length("head") + 1).alias("start"), F.length(escaped(F.col("text"))).alias("length"))).alias("target"))
    grouped = spans.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.min("past").alias("past"),
        F.first("system").alias("system"),
        F.max_by("earlier", F.when(F.col("opens"), 1)).alias("earlier"),
    )
    prefix = F.concat(F.coalesce("system.shown", F.lit("")), F.array_join("earlier", ""))
    return grouped.withColumn("prefix", prefix).select(
        "conv_id",
        "window",
        F.concat("prefix", F.array_join("turns.shown", "")).alias("formatted"),
        F.transform(
            F.filter("turns.target", lambda t: t.isNotNull()),
            lambda t: F.struct((t["start"] - F.col("past") + F.length("prefix")).alias("start"), t["length"].alias("length")),
        ).alias("loss"),
        (F.size("turns") + F.when((F.col("window") == 0) & F.col("system").isNotNull(), 1).otherwise(0)).alias("n_new"),
        (F.size("earlier") + F.when((F.col("window") > 0) & F.col("system").isNotNull(), 1).otherwise(0)).alias("n_repeated"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted window as an array of ``role, text``, restored."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(OPEN) + 1)), "\n", 1)
        text = F.substr(piece, F.lit(len(OPEN) + 2) + F.length(role))
        return F.struct(unescaped(F.replace(role, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from the windows, one row per conversation.

    Use it to prove that formatting lost nothing: ``turns_sha256`` covers each turn once
    (role, line break, text, line break), ``loss_sha256`` and ``loss_chars`` all text under
    the mask, and ``formatted_chars`` counts the windows with what they repeat.
    """
    windows = chat_windows(turns)
    fresh = F.slice(read_turns(F.col("formatted")), F.col("n_repeated") + 1, F.col("n_new"))
    # A retained system turn stands before the history: in the first window it is new and there is no history.
    told = F.array_join(F.transform(fresh, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss", lambda s: unescaped(F.substr("formatted", s["start"].cast("int"), s["length"]))), "")
    read = windows.select("conv_id", "window", "n_new", F.length("formatted").alias("chars"), told.alias("told"), learnt.alias("learnt"))
    parts = read.groupBy("conv_id").agg(
        F.sum("n_new").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("window", "told", "learnt"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"),
        F.count(F.lit(1)).alias("n_windows"),
    )
    joined = parts.withColumn("told", F.array_join("parts.told", "")).withColumn("learnt", F.array_join("parts.learnt", ""))
    return joined.select(
        "conv_id",
        "n_turns",
        F.sha2("told", 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )

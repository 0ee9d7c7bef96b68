"""Chat training windows with a token budget, whole turns and a loss mask.

Prefix sums of turn tokens place every turn in a window without a sequential
scan: turns are cut into stretches of the budget, and a turn that crosses a cut
gets a window of its own, so only a turn that is itself too long exceeds the
budget. Each later window starts with the conversation's system turn and the
last turns of the window before, up to a history budget. The loss mask covers
assistant texts, but not the repeated ones, so each is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.llm.text import let

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def escape_text(text: Column) -> Column:
    """``text`` without control strings: one backslash more between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """``role`` on one line and without control strings."""
    return escape_text(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape_text(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def turn_tokens(text: Column) -> Column:
    """Estimated tokens of a turn: one for every four bytes, and four for its markup."""
    return F.ceil(F.octet_length(text) / 4).cast("long") + 4


def chat_windows(turns: DataFrame, window_tokens: int = 2048,
                 history_tokens: int = 512) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as training windows.

    One row per window: conv_id, window_no (from 1), n_repeated (turns carried
    over), n_tokens, formatted, and loss_spans, the (start, length) in code
    points of each text to learn. Turns are taken in the order of turn, role
    and text; equal rows are separate turns, null roles and texts are empty.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("tokens", turn_tokens(F.col("text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    whole = Window.partitionBy("conv_id")
    placed = (rows
              .withColumn("seq", F.row_number().over(order))
              .withColumn("is_system", (F.col("seq") == 1) & (F.col("role") == "system"))
              .withColumn("ends", F.sum(F.when(F.col("is_system"), 0).otherwise(F.col("tokens")))
                          .over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("begins", F.when(F.col("is_system"), 0)
                          .otherwise(F.col("ends") - F.col("tokens")))
              .withColumn("fresh", F.greatest(
                  F.lit(1), F.lit(window_tokens - history_tokens)
                  - F.max(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(whole)))
              .withColumn("stretch", F.floor(F.col("begins") / F.col("fresh")))
              .withColumn("crosses", F.col("ends") > (F.col("stretch") + 1) * F.col("fresh")))
    by_window = Window.partitionBy("conv_id").orderBy("stretch", "crosses")
    placed = (placed.withColumn("window_no", F.dense_rank().over(by_window))
              .withColumn("window_ends", F.max("ends").over(by_window))
              .withColumn("last_window", F.max("window_no").over(whole)))
    own = F.col("window_no")
    carried = F.when(F.col("is_system"), F.sequence(F.lit(1), F.col("last_window"))).when(
        (own < F.col("last_window")) & (F.col("window_ends") - F.col("begins") <= history_tokens),
        F.array(own, own + 1)).otherwise(F.array(own))
    pieces = (placed.withColumn("home", own).withColumn("window_no", F.explode(carried))
              .withColumn("repeated", F.col("home") != F.col("window_no"))
              .withColumn("head", F.concat(F.lit(TURN_START), escape_role(F.col("role")), F.lit("\n")))
              .withColumn("body", escape_text(F.col("text")))
              .withColumn("piece", F.concat("head", "body", F.lit(TURN_END + "\n"))))
    inside = (Window.partitionBy("conv_id", "window_no").orderBy("seq")
              .rowsBetween(Window.unboundedPreceding, 0))
    pieces = pieces.withColumn(
        "start", F.sum(F.length("piece")).over(inside) - F.length("piece") + F.length("head"))
    return (pieces.groupBy("conv_id", "window_no").agg(
        F.count_if("repeated").alias("n_repeated"),
        F.sum("tokens").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(
            "seq", "piece", "start", F.length("body").alias("length"),
            ((F.col("role") == "assistant") & ~F.col("repeated")).alias("learned")))).alias("t"))
        .select("conv_id", "window_no", "n_repeated", "n_tokens",
                F.array_join(F.transform("t", lambda x: x["piece"]), "").alias("formatted"),
                F.transform(F.filter("t", lambda x: x["learned"]),
                            lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length")))
                .alias("loss_spans")))


def read_back(windows: DataFrame) -> DataFrame:
    """Digest of each conversation, decoded from its formatted windows alone.

    The turns digest is over role, line feed, text, line feed of every turn; the
    loss digest over the unescaped texts under the loss mask.
    """
    def turn(piece: Column) -> Column:
        return let(F.substring_index(piece, TURN_END, 1), lambda p: let(
            F.instr(p, "\n"), lambda at: F.concat(
                unescape_role(F.substring(p, F.lit(1), at - 1)), F.lit("\n"),
                unescape_text(F.substring(p, at + 1, F.length(p))), F.lit("\n"))))

    parts = F.split("formatted", r"<\|im_start\|>")
    new = F.slice(parts, F.col("n_repeated").cast("int") + 2,
                  F.size(parts) - 1 - F.col("n_repeated").cast("int"))
    decoded = windows.select(
        "conv_id", "window_no", F.transform(new, turn).alias("turns"),
        F.transform("loss_spans", lambda s: unescape_text(F.substring(
            F.col("formatted"), (s["start"] + 1).cast("int"), s["length"]))).alias("learned"),
        F.length("formatted").alias("chars"))
    whole = decoded.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window_no", "turns", "learned"))).alias("w"),
        F.sum(F.size("turns")).alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    joined = {name: F.array_join(F.flatten(F.transform("w", lambda x: x[field])), "")
              for name, field in (("all_turns", "turns"), ("all_learned", "learned"))}
    return whole.withColumns(joined).select(
        "conv_id", "n_turns", F.sha2(F.col("all_turns").cast("binary"), 256).alias("turns_sha256"),
        F.length("all_learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("all_learned").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"))

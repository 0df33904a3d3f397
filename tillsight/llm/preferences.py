"""Training rows for preference learning from pairs of conversations.

The turns that both conversations begin with are rendered once, as the prompt. What
follows is rendered for each side as a completion in pieces, with a mask that tells
which pieces to train on: what the assistant says, but neither its header nor what
others say.

Markers within a text can't open or close a turn: where a text has ``<|``, also with backslashes
between, one more backslash is put in. Taking one out gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "<|{role}|>\n"
END = "<|end|>\n"
TRAINED_ROLE = "assistant"
TURNS = "array<struct<role:string,text:string>>"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` (role, text) in order.

    Repeated rows count once. Different turns of one number follow each other by role
    and text; turns without a number come first. Rows without conv_id are left out.
    """
    rows = turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("t"))
    return rows.select("conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _header(role: Column) -> Column:
    before, after = HEADER.split("{role}")
    return F.concat(F.lit(before), F.regexp_replace(F.coalesce(role, F.lit("")), r"[<|>\r\n]", "_"), F.lit(after))


def escaped(text: Column) -> Column:
    """``text`` without markers; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def _pieces(turns: Column) -> Column:
    piece = lambda text, train: F.struct(text.alias("text"), train.alias("train"))
    said = lambda t: F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False))
    one = lambda t: F.array(piece(_header(t["role"]), F.lit(False)), piece(F.concat(escaped(t["text"]), F.lit(END)), said(t)))
    return F.flatten(F.transform(turns, one))


def format_pairs(pairs: DataFrame) -> DataFrame:
    """Add the training columns to rows with ``chosen`` and ``rejected``, each an array of (role, text).

    New columns: ``n_shared`` (turns in the longest common prefix), ``prompt`` (those
    turns as one string), and ``chosen_pieces`` and ``rejected_pieces``, arrays of (text,
    train); joined after the prompt, the texts of one side give its whole conversation.
    A null conversation counts as one without turns, a null role or text as empty. A
    side that is a prefix of the other, or equal to it, has no pieces.
    """
    side = lambda name: F.coalesce(F.col(name).cast(TURNS), F.array().cast(TURNS))
    both = pairs.withColumns({"_c": side("chosen"), "_r": side("rejected")})
    same = F.zip_with("_c", "_r", lambda a, b: a.eqNullSafe(b))
    parting = F.array_position(same, False)
    shorter = F.least(F.size("_c"), F.size("_r"))
    both = both.withColumn("n_shared", F.when(parting > 0, F.least(parting - 1, shorter)).otherwise(shorter).cast("int"))
    rest = lambda name: F.slice(name, F.col("n_shared") + 1, F.size(name) + 1)
    return both.withColumns({
        "prompt": F.array_join(F.transform(_pieces(F.slice("_c", F.lit(1), F.col("n_shared"))), lambda p: p["text"]), ""),
        "chosen_pieces": _pieces(rest("_c")), "rejected_pieces": _pieces(rest("_r"))}).drop("_c", "_r")

"""Preference pairs for chat models: one shared prompt, two masked completions.

A pair is two conversations, chosen and rejected.  The turns on which both agree from
the start are the prompt, rendered once; the turns after it are each side's
completion, in which only the assistant's words are learned from.

The result has one row for each rendered turn, not one for each pair: a pair of any
length is then spread over tasks like any other rows.  Joined in order of ``position``,
each turn's ``header`` and ``text`` of ``prompt`` and ``chosen`` (or ``rejected``) are the
training example.  ``learn`` is the mask of ``text``, which ends with the turn's end mark;
headers are never learned.  Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _plain(text: Column) -> Column:
    """Text in which no turn can begin or end: a backslash breaks up marks that it holds; null counts as empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<\\|im_"))


def render(role: Column, text: Column) -> tuple[Column, Column]:
    """(header, text) of a turn in the ChatML layout; the role is a single line."""
    return (F.concat(F.lit(TURN_START), F.regexp_replace(_plain(role), r"\s+", " "), F.lit("\n")),
            F.concat(_plain(text), F.lit(TURN_END)))


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair_col: str = "conv_id") -> DataFrame:
    """(pair_id, side, position, role, header, text, learn) for two tables of turns (``pair_col``, turn, role, text).

    ``side`` is prompt, chosen or rejected; ``position`` is the turn.  Rows
    without a pair or turn are left out, and of several rows for one turn the
    smallest counts.  A pair that only one table has is no pair.  Of two equal
    conversations everything is prompt, so nothing is learned from them.
    """
    def turns(table: DataFrame, side: str) -> DataFrame:
        return (table.where(F.col(pair_col).isNotNull() & F.col("turn").isNotNull())
                .groupBy(F.col(pair_col).alias("pair_id"), F.col("turn").alias("position"))
                .agg(F.min(F.struct(F.col("role").alias("role"), F.col("text").alias("text"))).alias(side)))

    both = turns(chosen, "chosen").join(turns(rejected, "rejected"), ["pair_id", "position"], "full")
    # The first turn on which the sides differ, or beyond the last; a minimum is combined before the shuffle.
    differs = ~F.col("chosen").eqNullSafe(F.col("rejected"))
    forks = both.groupBy("pair_id").agg(
        F.min(F.when(differs, F.col("position"))).alias("fork"), F.count("chosen").alias("n_chosen"),
        F.count("rejected").alias("n_rejected")).where("n_chosen > 0 and n_rejected > 0").select("pair_id", "fork")
    is_prompt = F.col("fork").isNull() | (F.col("position") < F.col("fork"))
    sides = F.when(is_prompt, F.array(F.struct(F.lit("prompt").alias("side"), F.col("chosen").alias("turn")))).otherwise(
        F.array(F.struct(F.lit("chosen").alias("side"), F.col("chosen").alias("turn")),
                F.struct(F.lit("rejected").alias("side"), F.col("rejected").alias("turn"))))
    header, text = render(F.col("part.turn.role"), F.col("part.turn.text"))
    return (both.join(forks, "pair_id").select("pair_id", "position", F.explode(sides).alias("part"))
            .where(F.col("part.turn").isNotNull())
            .select("pair_id", "part.side", "position", "part.turn.role",
                    header.alias("header"), text.alias("text"),
                    ((F.col("part.side") != "prompt") & F.col("part.turn.role").eqNullSafe("assistant")).alias("learn")))

"""Stop words and noun lemmas, applied as joins against lexicon tables.

A token's lemma is the shortest of its candidate forms that is a known noun
(ties to the alphabetically first); with no known candidate the token stays.
Candidates are the token itself plus either its listed irregular forms or,
when it has none, the results of the regular plural rules below.  The rules
are applied once.  The lemma table is built for the distinct tokens only, so
the per-token work runs once per vocabulary entry, not once per occurrence.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.text import drop_listed_tokens

# Regular noun plural rules (suffix -> replacement), as used by WordNet's morphy.
NOUN_SUFFIX_RULES = [
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
]

# Stop words that are tested in place; a longer list goes through a join.
MOST_LISTED = 10_000


def _rule_forms(token: Column) -> Column:
    forms = []
    for suffix, repl in NOUN_SUFFIX_RULES:
        stem = token.substr(F.lit(1), F.length(token) - F.lit(len(suffix)))
        forms.append(F.when(token.endswith(suffix), F.concat(stem, F.lit(repl))))
    return F.filter(F.array(*forms), lambda x: x.isNotNull())


def build_lemma_table(tokens: DataFrame, nouns: DataFrame, exceptions: DataFrame,
                      token_col: str = "token") -> DataFrame:
    """token -> lemma for the distinct values of ``tokens[token_col]``.

    ``nouns`` has column ``lemma``; ``exceptions`` has ``token`` and ``lemma``.
    """
    distinct = tokens.select(F.col(token_col).alias("token")).where(F.col("token").isNotNull()).distinct()
    irregular = (exceptions.where(F.col("token").isNotNull() & F.col("lemma").isNotNull())
                 .groupBy("token").agg(F.collect_set("lemma").alias("irregular")))
    with_irr = distinct.join(irregular, "token", "left")
    tok = F.col("token")
    candidates = F.concat(F.array(tok), F.coalesce(F.col("irregular"), _rule_forms(tok)))
    cands = with_irr.select("token", F.explode(F.array_distinct(candidates)).alias("cand"))
    known = nouns.select(F.col("lemma").alias("cand")).where(F.col("cand").isNotNull()).distinct()
    best = (cands.join(known, "cand")
            .groupBy("token").agg(F.min(F.struct(F.length("cand").alias("n"), F.col("cand"))).alias("best")))
    return (distinct.join(best, "token", "left")
            .select("token", F.coalesce(F.col("best.cand"), F.col("token")).alias("lemma")))


def remove_stop_words(df: DataFrame, stop_words: DataFrame, token_col: str = "token",
                      word_col: str = "word") -> DataFrame:
    """Drop rows whose token equals a stop word (exact string)."""
    words = stop_words.select(F.col(word_col).alias("_kd_word")).where(F.col("_kd_word").isNotNull())
    return df.join(words, F.col(token_col) == F.col("_kd_word"), "left_anti")


def map_token_arrays(df: DataFrame, key: list[str], tokens_col: str, lookup: DataFrame | None = None,
                     stop_words: DataFrame | None = None, out_col: str | None = None) -> DataFrame:
    """Rewrite an array column token by token, keeping order and repeats.

    Tokens equal to a stop word are removed; the others are replaced by their
    ``lookup`` lemma when they have one.  Rows with an empty or emptied list
    keep an empty list.  ``key`` must identify rows uniquely.

    A stop list of up to ``MOST_LISTED`` words is tested in place.  For all else each
    row gets a small map of those of its distinct tokens that change, and applies
    it to the array; occurrences are never taken apart.
    """
    out_col = out_col or tokens_col
    df = df.withColumn(out_col, F.coalesce(tokens_col, F.array().cast("array<string>")))
    changes = []
    if stop_words is not None:
        words = stop_words.select("word").where(F.col("word").isNotNull()).distinct()
        listed = [r["word"] for r in words.limit(MOST_LISTED + 1).collect()]
        if len(listed) <= MOST_LISTED:
            df = df.withColumn(out_col, drop_listed_tokens(out_col, listed))
        else:
            # No token is empty, so an empty string marks one to leave out.
            changes.append(words.select(F.col("word").alias("_kd_token"), F.lit("").alias("_kd_becomes")))
    if lookup is not None:
        lemmas = lookup.select(F.col("token").alias("_kd_token"), F.col("lemma").alias("_kd_becomes")) \
            .where("_kd_token <> _kd_becomes")
        changes.append(lemmas.join(changes[0], "_kd_token", "left_anti") if changes else lemmas)
    if not changes:
        return df
    changed = reduce(DataFrame.unionByName, changes)
    keys = [F.col(c).alias(f"_kd_key{i}") for i, c in enumerate(key)]
    maps = (df.select(*keys, F.explode(F.array_distinct(out_col)).alias("_kd_token")).join(changed, "_kd_token")
            .groupBy(*[f"_kd_key{i}" for i in range(len(key))])
            .agg(F.map_from_entries(F.collect_list(F.struct("_kd_token", "_kd_becomes"))).alias("_kd_map")))
    same_row = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_kd_key{i}")) for i, c in enumerate(key)])
    becomes = F.transform(out_col, lambda t: F.coalesce(F.try_element_at("_kd_map", t), t))
    return df.join(maps, same_row, "left").withColumn(out_col, F.filter(becomes, lambda t: t.isNull() | (t != ""))) \
        .drop("_kd_map", *[f"_kd_key{i}" for i in range(len(key))])

"""Keyword labels for titles: the first matching rule wins.

Rules are an ordered table ``(rule_order, keyword, label)``.  A small rule set
(the usual case: four rules) becomes one ``CASE WHEN`` chain evaluated inside
whole-stage codegen.  A large rule set is matched exactly by one automaton over
all keywords (substring rules) or an equi-join on tokens (whole-word rules), so
neither path caps the number of rules or passes the rules through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manchete.functions.text import contains_keyword, lowercase, tokens
from manchete.operators.substrings import substring_matches
from manchete.schemas import DEFAULT_TERM_RULES

# Up to this many rules are compiled into a CASE WHEN chain.
MAX_INLINE_RULES = 256


@dataclass(frozen=True)
class TermRules:
    """Ordered keyword rules, or a DataFrame of them when there are many."""

    rules: tuple[tuple[int, str, str], ...] | None
    table: DataFrame | None = None

    @property
    def inline(self) -> bool:
        return self.rules is not None


def default_rules() -> TermRules:
    return TermRules(tuple(DEFAULT_TERM_RULES))


def load_rules(rules: DataFrame) -> TermRules:
    """Read an ordered rule table; only a bounded number of rows is ever collected."""
    clean = rules.select(
        F.col("rule_order").cast("int"), F.col("keyword").cast("string"), F.col("label").cast("string")
    ).where(F.col("keyword").isNotNull())
    head = clean.orderBy("rule_order").limit(MAX_INLINE_RULES + 1).collect()
    if len(head) <= MAX_INLINE_RULES:
        return TermRules(tuple((r.rule_order, r.keyword, r.label) for r in head))
    return TermRules(None, clean)


def first_match_label(title: Column, rules: TermRules) -> Column:
    """Label of the first rule whose keyword is a substring of lower(title).

    NULL when no rule matches or the title is NULL.  Keyword characters are
    literal (``%`` and ``_`` are not wildcards).
    """
    if not rules.inline:
        raise ValueError("large rule sets are applied with classify_first_match")
    low = lowercase(title)
    expr = None
    for _, keyword, label in sorted(rules.rules):
        cond = contains_keyword(low, keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def classify_first_match(
    rows: DataFrame, rules: TermRules, column: str = "titulo", out: str = "termo", id_col: str = "id"
) -> DataFrame:
    """Add ``out``: the first matching rule's label for ``column`` (NULL if none).

    Few rules compile into one CASE WHEN.  Many rules are matched exactly by an
    automaton (``id_col`` must identify rows), and the
    smallest ``rule_order`` per row wins; an empty keyword matches every
    non-null title.
    """
    if rules.inline:
        return rows.withColumn(out, first_match_label(F.col(column), rules))
    table = rules.table
    low = rows.select(id_col, F.lower(F.col(column)).alias("__low")).where(F.col("__low").isNotNull())
    pairs = substring_matches(low, id_col, "__low", table.select("keyword").distinct(), "keyword")
    found = pairs.join(table, "keyword").select(id_col, "rule_order", "label")
    empty = table.where(F.length("keyword") == 0).agg(
        F.min("rule_order").alias("rule_order"), F.min_by("label", "rule_order").alias("label")
    ).where(F.col("rule_order").isNotNull())
    # ``empty`` is at most one row: joined on a constant key it is broadcast.
    every = low.select(id_col, F.lit(1).alias("__k")).join(
        F.broadcast(empty.withColumn("__k", F.lit(1))), "__k"
    ).select(id_col, "rule_order", "label")
    best = found.unionByName(every).groupBy(id_col).agg(F.min_by("label", "rule_order").alias(out))
    return rows.join(best, id_col, "left")


def classify_whole_word(
    rows: DataFrame, rules: TermRules, column: str = "titulo", out: str = "termo", id_col: str = "id"
) -> DataFrame:
    """Add ``out``: the label of the first rule whose keyword equals a token of the title."""
    if rules.inline:
        toks = tokens(F.col(column))
        expr = None
        for _, keyword, label in sorted(rules.rules):
            cond = F.array_contains(toks, F.lit(keyword))
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        return rows.withColumn(out, expr if expr is not None else F.lit(None).cast("string"))
    # Exact for any number of rules: explode distinct tokens, equi-join the rules,
    # keep the smallest rule_order per row.
    hits = (
        rows.select(id_col, F.explode(F.array_distinct(tokens(F.col(column)))).alias("keyword"))
        .join(rules.table, "keyword")
        .groupBy(id_col)
        .agg(F.min_by("label", "rule_order").alias(out))
    )
    return rows.join(hits, id_col, "left")

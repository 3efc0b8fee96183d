"""Tokens and edit-distance rules of the interest matcher."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates description tokens.
TOKEN_SEPARATORS = r"[ \t\r\n]+"


def tokens(text: Column) -> Column:
    """Whitespace tokens of ``text``, empty tokens dropped; null text gives []."""
    parts = F.split(F.coalesce(text, F.lit("")), TOKEN_SEPARATORS, -1)
    return F.filter(parts, lambda t: t != "")


def edit_budget(length: Column) -> Column:
    """Edits allowed for a token of ``length`` characters: (length + 1) div 4."""
    return F.floor((length + 1) / 4).cast("int")


def root_cut(token: Column, keyword: Column) -> Column:
    """The first ``length(keyword)`` characters of ``token``."""
    return F.substring(token, 1, F.length(keyword))


def rule_distance(token: Column, keyword: Column, method: Column) -> Column:
    """Edit distance a rule tests: whole token, or its keyword-length prefix."""
    probe = F.when(method == "root", root_cut(token, keyword)).otherwise(token)
    return F.levenshtein(probe, keyword)


def rule_matches(token: Column, keyword: Column, method: Column) -> Column:
    """True when ``token`` matches a rule of ``method`` exact, fuzzy or root.

    The fuzzy budget comes from the token's length and the root budget from
    the cut's length, never from the keyword.
    """
    cut = root_cut(token, keyword)
    return (
        F.when(method == "exact", token == keyword)
        .when(method == "fuzzy", F.levenshtein(token, keyword) <= edit_budget(F.length(token)))
        .when(method == "root", F.levenshtein(cut, keyword) <= edit_budget(F.length(cut)))
        .otherwise(F.lit(False))
    )

"""Interest mining: match description tokens against keyword rules.

Rules are ``(rule_id, keyword, interest, method)`` rows with method
``exact`` (token equals keyword), ``fuzzy`` (edit distance within the
token's budget ``(len + 1) div 4``) or ``root`` (the token's keyword-length
prefix within its own budget).  Matching is a pure function of token,
keyword and method, so it runs once per *distinct* token:

* the vocabulary (distinct tokens with occurrence counts) is a partial
  aggregation of exploded tokens;
* rules are a small, size-checked broadcast table, expanded to the token
  lengths they can possibly match, so fuzzy and root rules join the
  vocabulary on a length key instead of comparing every token with every
  rule;
* descriptions are keyed by an MD5 of their text and tokenized where they
  are read; token rows carry the 32-character key, never the whole text,
  through a shuffle; matched tokens are stored once, and Spark broadcasts
  them to the descriptions where their size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.joins import bounded_broadcast
from sessionlens.functions.text import edit_budget, root_cut, tokens
from sessionlens.session import materialize

# Rule tables are hand-written models; more rules than this are not broadcast.
MAX_BROADCAST_RULES = 100_000


def token_occurrences(profiles: DataFrame) -> DataFrame:
    """One row per token occurrence of every description row (repeats included)."""
    return profiles.select(F.explode(tokens(F.col("text"))).alias("token"))


def vocabulary(profiles: DataFrame) -> DataFrame:
    """Distinct tokens with their number of occurrences over all rows."""
    return token_occurrences(profiles).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def word_frequencies(profiles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token, ranked from 1."""
    from sessionlens.operators.ranking import top_k
    return top_k(vocabulary(profiles), [F.desc("occurrences"), F.asc("token")], k).select(
        "rank", "token", "occurrences")


def _length_keys(method: str, max_len: int) -> Column:
    """Token lengths (root: capped at ``max_len``) a rule can possibly match."""
    kl = F.length("keyword")
    cand = F.sequence(F.lit(0), F.greatest(kl * 2 + 4, F.lit(max_len)))
    if method == "fuzzy":
        # |len(t) - len(k)| <= budget(len(t)) is necessary for distance <= budget.
        return F.filter(cand, lambda L: F.abs(L - kl) <= edit_budget(L))
    # root: the cut has length min(len(t), len(k)); key tokens by least(len, max_len).
    return F.filter(cand, lambda L: (L <= F.lit(max_len)) & (
        (L >= kl) | ((kl - L) <= edit_budget(L))))


def _rules(rules: DataFrame, method: str) -> DataFrame:
    return rules.where(F.col("method") == method).select("rule_id", "keyword", "interest", "method")


def match_vocabulary(vocab: DataFrame, rules: DataFrame, methods: Sequence[str] = ("exact", "fuzzy", "root")
                     ) -> DataFrame:
    """``(token, rule_id, keyword, interest, method, distance)`` for every match."""
    out = None
    vocab = vocab.select("token")
    if "exact" in methods:
        ex = bounded_broadcast(_rules(rules, "exact"), MAX_BROADCAST_RULES)
        m = vocab.join(ex, vocab["token"] == ex["keyword"], "inner").select(
            "token", "rule_id", "keyword", "interest", "method", F.lit(0).alias("distance"))
        out = m
    max_len = rules.agg(F.max(F.length("keyword"))).first()[0] or 0
    for method in ("fuzzy", "root"):
        if method not in methods:
            continue
        r = _rules(rules, method).withColumn("_len", F.explode(_length_keys(method, max_len)))
        r = bounded_broadcast(r, MAX_BROADCAST_RULES * 8)
        tok_len = F.length("token") if method == "fuzzy" else F.least(F.length("token"), F.lit(max_len))
        v = vocab.withColumn("_len", tok_len)
        probe = F.col("token") if method == "fuzzy" else root_cut(F.col("token"), F.col("keyword"))
        m = (v.join(r, "_len", "inner")
             .withColumn("distance", F.levenshtein(probe, F.col("keyword")))
             .where(F.col("distance") <= edit_budget(F.length(probe)))
             .select("token", "rule_id", "keyword", "interest", "method", "distance"))
        out = m if out is None else out.unionByName(m)
    return out


def match_tokens(profiles: DataFrame, rules: DataFrame, method: str) -> DataFrame:
    """Distinct description tokens matching rules of one method."""
    return match_vocabulary(vocabulary(profiles), rules, [method])


def keyed_texts(profiles: DataFrame) -> DataFrame:
    """Every non-null text as ``(_tk, n, toks)``: MD5 key, row weight 1, tokens.

    Keying and tokenizing happen where the rows are read, so no later step
    shuffles whole texts; rows with equal texts share a key.
    """
    return profiles.where(F.col("text").isNotNull()).select(
        F.md5("text").alias("_tk"), F.lit(1).cast("bigint").alias("n"), tokens(F.col("text")).alias("toks"))


def text_interests(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct ``(_tk, interest)`` for texts, or users, with a token matching the interest."""
    matched = materialize(matches.select("token", "interest").distinct(), "matched-tokens")
    toks = texts.select("_tk", F.explode(F.array_distinct("toks")).alias("token"))
    return toks.join(matched, "token", "inner").select("_tk", "interest").distinct()


def _selected_rules(rules: DataFrame, interests: Sequence[str] | None) -> DataFrame:
    return rules if interests is None else rules.where(F.col("interest").isin(*interests))


def interest_users(profiles: DataFrame, rules: DataFrame,
                   interests: Sequence[str] | None = None) -> DataFrame:
    """Distinct ``(user_id, interest)`` whose description matches a rule of it."""
    rules = _selected_rules(rules, interests)
    users = profiles.select(F.col("user_id").alias("_tk"), tokens(F.col("text")).alias("toks"))
    return text_interests(users, match_vocabulary(vocabulary(profiles), rules)).withColumnRenamed("_tk", "user_id")


def interest_vocabulary(profiles: DataFrame, rules: DataFrame, k: int = 100,
                        interests: Sequence[str] | None = None) -> DataFrame:
    """Per interest, the ``k`` most frequent tokens of the matching rows."""
    from sessionlens.operators.ranking import top_k_per_group
    rules = _selected_rules(rules, interests)
    texts = keyed_texts(profiles)
    ti = text_interests(texts, match_vocabulary(vocabulary(profiles), rules))
    occ = texts.select("_tk", "n", F.explode("toks").alias("token"))
    counts = (occ.join(ti, "_tk", "inner").groupBy("interest", "token")
              .agg(F.sum("n").alias("occurrences")))
    return top_k_per_group(counts, ["interest"], [F.desc("occurrences"), F.asc("token")], k).select(
        "interest", "rank", "token", "occurrences")


def keyword_variants(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, matching tokens longer than 2 characters with occurrence counts."""
    vocab = vocabulary(profiles)
    m = match_vocabulary(vocab, rules).where(F.length("token") > 2)
    return (m.join(vocab, "token", "inner")
            .select("rule_id", "interest", "keyword", "token", "occurrences")
            .orderBy("interest", "keyword", F.desc("occurrences"), "token"))


def keyword_probe(profiles: DataFrame, rules: DataFrame, word: str, interest: str = "music",
                  limit: int = 50) -> DataFrame:
    """Root-match a trial word inside the descriptions that matched an interest.

    For each matching row, ``probe`` is its tokens that root-match ``word``,
    joined by single spaces in text order.  Returns the first ``limit``
    distinct non-empty probes in binary order, with ``nonempty``, the number
    of rows (repeats included) whose probe is non-empty.
    """
    from sessionlens.operators.ranking import top_k
    sel = _selected_rules(rules, [interest])
    texts = keyed_texts(profiles)
    ti = text_interests(texts, match_vocabulary(vocabulary(profiles), sel))
    w = F.lit(word)

    def hit(t):
        cut = F.substring(t, 1, len(word))
        return F.levenshtein(cut, w) <= edit_budget(F.length(cut))

    probes = (texts.join(ti.select("_tk").distinct(), "_tk", "left_semi")
              .select("n", F.array_join(F.filter("toks", hit), " ").alias("probe"))
              .where(F.col("probe") != ""))
    nonempty = probes.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()
    head = top_k(probes.select("probe").distinct(), [F.asc("probe")], limit)
    return head.select("rank", "probe", nonempty.alias("nonempty"))


def suggest_keywords(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Tokens of interested users that no rule of the interest matches yet.

    Returns (interest, token, interested_users, all_users, lift), counting distinct users.
    ``lift`` compares the token's share among the users of the interest with that among all
    users who have any token; above 1, interested users use it more.  Tokens are compared
    exactly, and none is left out for being rare.
    """
    held = materialize(profiles.select("user_id", F.explode(F.array_distinct(tokens(F.col("text")))).alias("token"))
                       .distinct(), "user-tokens")
    matched = materialize(match_vocabulary(held.select("token").distinct(), rules).select("token", "interest").distinct(),
                          "matched-tokens")
    interested = materialize(held.join(matched, "token").select("user_id", "interest").distinct(), "interested-users")
    per_interest = interested.groupBy("interest").agg(F.count("*").alias("_of_interest"))
    everyone = held.agg(F.count_distinct("user_id")).scalar()
    counted = (held.join(interested, "user_id").groupBy("interest", "token").agg(F.count("*").alias("interested_users"))
               .join(matched, ["interest", "token"], "left_anti"))
    all_users = held.groupBy("token").agg(F.count("*").alias("all_users"))
    lift = (F.col("interested_users") / F.col("_of_interest")) / (F.col("all_users") / everyone)
    return counted.join(all_users, "token").join(per_interest, "interest").select(
        "interest", "token", "interested_users", "all_users", lift.alias("lift"))

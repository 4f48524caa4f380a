"""Judge documents by quality rules whose reliability is estimated, not assumed.

Each rule votes that a document is poor, votes that it is fine, or abstains.
Expectation-maximisation over the counts of vote patterns estimates how often
each rule fires on poor and on fine documents; every document then has a
probability of being poor.  Everything is DataFrame expressions: one pass
measures the texts, all later steps run on the measures.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.llm.texts import SPACES
from verdant.session import cut_lineage

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_shouts", "n_upper", "n_distinct_words")
WINDOW = 5
EM_STEPS = 25
#: The thresholds are set so that a rule fires on no more than this share of fine documents. Without
#: the bound the model would take the most common defect for "poor" and the others for a trait of fine texts.
FALSE_ALARMS = 0.002


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measures of every text, counted over the whole of it; a null text is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    inner = F.btrim(text, F.lit(SPACES))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    first = docs.select(
        F.col(id_col).alias("doc_id"), words.alias("words"), lines.alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[!?]{2,}")).cast("long").alias("n_shouts"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.char_length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
    )
    n = F.size("words")
    windows = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))))
    second = first.select(
        "doc_id", "n_symbols", "n_shouts", "n_upper", "word_chars", n.cast("long").alias("n_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(windows, F.array().cast("array<long>")).alias("windows"),
    )
    # Windows in order of hash, so that equal ones are neighbours; only texts that repeat one are ordered.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    third = second.withColumn("ordered", ordered).drop("windows")

    def equals(x: Column, at: Column) -> Column:
        return F.coalesce(F.get(F.col("ordered"), at)["h"] == x["h"], F.lit(False))

    found = F.filter("ordered", lambda x, j: equals(x, j - 1) | equals(x, j + 1))
    fourth = third.withColumn("starts", F.sort_array(F.transform(found, lambda x: x["i"]))).drop("ordered")
    # A window adds the words up to the next repeated window's start, five at most.
    added = F.transform("starts", lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("starts"), j + 1) - x, F.lit(WINDOW))))
    covered = F.aggregate(added, F.lit(0), lambda a, b: a + b)
    return fourth.select("doc_id", *[c for c in MEASURES if c != "n_repeat_words"], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote: 1 for poor, 0 for fine, null where it abstains."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))

    def rule(value: Column, fine: float, poor: float, applies: Column | None = None) -> Column:
        vote = F.when(value > poor, 1).when(value <= fine, 0)
        return vote if applies is None else F.when(applies, vote)

    return {
        "symbols": rule(F.col("n_symbols") / n, 0.05, 0.15),
        "shouts": rule(F.col("n_shouts") / n, 0.05, 0.15),
        "capitals": rule(F.col("n_upper") / chars, 0.25, 0.5, F.col("word_chars") >= 40),
        "repeats": rule(F.col("n_repeat_words") / n, 0.1, 0.2, F.col("n_words") >= 10),
        "lines": rule(F.col("n_dup_lines") / n, 0.02, 0.1),
        "variety": rule(1 - F.col("n_distinct_words") / n, 0.8, 0.9, F.col("n_words") >= 30),
        "word_length": rule(chars / n, 14.0, 25.0),
    }


def estimate_rules(votes: DataFrame, names: list[str]) -> tuple[float, dict[str, tuple[float, float]]]:
    """The share of poor documents, and how often each rule fires on poor and on fine ones.

    The vote patterns (at most three votes to the power of the rules) are counted
    once; each step is one aggregate over them.  Documents with any vote for poor
    start as probably poor.
    """
    patterns = cut_lineage(votes.groupBy(*names).agg(F.count("*").alias("n")))
    fired = sum((F.coalesce(F.col(c), F.lit(0)) for c in names), F.lit(0))
    poor: Column = F.when(fired > 0, 0.9).otherwise(0.05)
    share, rates = 0.1, {c: (0.5, FALSE_ALARMS) for c in names}
    for _ in range(EM_STEPS):
        weighed = patterns.select("*", poor.alias("p"))
        sums = [F.sum(F.col("n") * F.col("p")).alias("poor"), F.sum("n").alias("all")]
        for c in names:
            voted = F.when(F.col(c).isNotNull(), F.col("n")).otherwise(0)
            sums += [F.sum(voted * F.col("p")).alias(f"{c}_poor"), F.sum(voted * (1 - F.col("p"))).alias(f"{c}_fine")]
            sums += [F.sum(voted * F.col(c) * F.col("p")).alias(f"{c}_hit"), F.sum(voted * F.col(c) * (1 - F.col("p"))).alias(f"{c}_false")]
        row = weighed.agg(*sums).first().asDict()
        if not row["all"]:
            break
        before, share = share, (row["poor"] + 1) / (row["all"] + 10)
        rates = {
            c: (((row[f"{c}_hit"] or 0) + 1) / (row[f"{c}_poor"] + 4), min(FALSE_ALARMS, ((row[f"{c}_false"] or 0) + 0.01) / (row[f"{c}_fine"] + 4))) for c in names
        }
        poor = poor_probability(share, rates)
        if abs(before - share) < 1e-6:
            break
    return share, rates


def poor_probability(share: float, rates: dict[str, tuple[float, float]]) -> Column:
    """The probability that a document with the votes in the rules' columns is poor."""
    odds: Column = F.lit(math.log(share / (1 - share)))
    for c, (poor, fine) in rates.items():
        fires, silent = math.log(poor / fine), math.log((1 - poor) / (1 - fine))
        odds = odds + F.when(F.col(c) == 1, fires).when(F.col(c) == 0, silent).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its measures, ``base_failed``, ``poor_probability`` and ``kept``.

    ``base_failed`` marks fewer than 10 words, or more than a fifth of the words in
    repeated five-word windows.  Such documents go, and those whose probability of
    being poor exceeds ``threshold``.  A null or empty text has no words and fails.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    measured = cut_lineage(measure_texts(docs, id_col, text_col))
    rules = rule_votes()
    votes = measured.withColumns({f"_{k}": v for k, v in rules.items()})
    names = [f"_{k}" for k in rules]
    share, rates = estimate_rules(votes, names)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = votes.withColumn("base_failed", base).withColumn("poor_probability", poor_probability(share, rates))
    kept = ~F.col("base_failed") & (F.col("poor_probability") <= threshold)
    return judged.select("doc_id", *MEASURES, "base_failed", "poor_probability", kept.alias("kept"))

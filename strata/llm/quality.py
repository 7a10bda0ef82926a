"""Quality filtering by weak supervision.

A set of rules looks at each document.  Each votes for good or bad or abstains;
none is right every time.  Expectation-maximisation estimates how often each
rule is right from how the rules agree over all documents, without any labels,
and gives each document a posterior probability of being good.  That replaces a
filter in which a document must pass every rule.

Only the vote patterns and their counts matter for the estimates.  There are at
most three to the power of the number of rules, whatever the number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import bound, documents, saved, spaced, words_of

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
STEPS = 30
#: Share of votes of each kind that are taken to be chance, so that no single vote decides alone.
NOISE = 0.01
#: Marks in a row, or one that stands alone.
MARKS = r"[\p{P}\p{S}]{2}|(?<=\s)[\p{P}\p{S}](?=\s)"
FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def window_hashes(words: Column) -> Column:
    """Hashes of all runs of ``WINDOW`` hashed words, in order; empty if there are fewer words.

    Neighbouring runs are joined three times over, so a run of eight takes three steps.
    """
    def joined(runs: Column, step: int) -> Column:
        return bound(runs, lambda x: F.zip_with(
            F.slice(x, 1, F.greatest(F.size(x) - step, F.lit(0))), F.slice(x, step + 1, F.size(x)),
            lambda a, b: F.xxhash64(a, b)))

    return joined(joined(joined(words, 1), 2), 4)


def repeated_words(words: Column) -> Column:
    """Words of an array of word hashes that lie in a window of ``WINDOW`` words found twice or more.

    The starts of windows are sorted by hash, so that equal ones are neighbours; the
    lengths that repeated ones cover are then added up in order.
    """
    def starts(o: Column) -> Column:
        return F.sort_array(F.array_compact(F.transform(o, lambda x, k: F.when(
            (x["h"] == F.get(o, k - 1)["h"]) | (x["h"] == F.get(o, k + 1)["h"]), x["i"]))))

    def covered(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.aggregate(
            bound(ordered, starts), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("at")),
            lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["at"])).alias("n"), i.alias("at")),
            lambda s: s["n"])

    return bound(window_hashes(words), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))).cast("long")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures that the rules look at, over whole texts.

    A null text has no words and no lines.  Columns of the measures' names are
    replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform(words_of(F.col(text)), lambda w: F.xxhash64(w))
    return docs.withColumns({
        "__w": bound(hashes, lambda h: F.struct(
            F.size(h).alias("n"), F.size(F.array_distinct(h)).alias("distinct"), repeated_words(h).alias("repeated"))),
        "__l": bound(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))),
    }).withColumns({
        "n_words": F.col("__w.n").cast("long"),
        "word_chars": F.length(F.replace(spaced(F.col(text)), F.lit(" "), F.lit(""))).cast("long"),
        "n_symbols": F.regexp_count(content, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.col("__l.n") - F.col("__l.distinct")).cast("long"),
        "n_repeat_words": F.col("__w.repeated"),
        "__capitals": F.regexp_count(content, F.lit(r"\p{Lu}")),
        "__marks": F.regexp_count(content, F.lit(MARKS)),
        "__distinct": F.col("__w.distinct").cast("double"),
        "__lines": F.col("__l.n"),
    }).drop("__w", "__l")


def votes() -> dict[str, Column]:
    """The rules: 1 for good, -1 for bad, 0 to abstain."""
    def rule(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    n, chars, lines = F.col("n_words"), F.greatest(F.col("word_chars"), F.lit(1)), F.col("__lines")
    return {
        "length": rule(n < 20, n >= 50),
        "word_length": rule((chars < 3 * n) | (chars > 12 * n), (chars >= 4 * n) & (chars <= 9 * n)),
        "symbols": rule(F.col("n_symbols") * 10 > n, F.col("n_symbols") * 100 <= n),
        "capitals": rule(F.col("__capitals") * 10 > 3 * chars, F.col("__capitals") * 10 <= chars),
        "repeats": rule((F.col("n_dup_lines") * 10 > 3 * lines) | (F.col("n_repeat_words") * 5 > n),
                        F.col("n_repeat_words") * 20 <= n),
        "marks": rule(F.col("__marks") * 20 > n, F.col("__marks") * 50 <= n),
        # The number of distinct words grows about with the root of a text's length.
        "variety": rule(F.col("__distinct") ** 2 < 16 * n, F.col("__distinct") ** 2 >= 25 * n),
    }


@dataclass
class Model:
    """The share of good documents, and how each rule votes on good and on bad ones.

    ``chances[rule][vote]`` holds the chance of that vote for a good document and for
    a bad one.
    """

    good: float
    chances: dict[str, dict[int, tuple[float, float]]]

    def chance(self, pattern: tuple[int, ...]) -> float:
        """Probability of good given the votes of all rules in order."""
        odds = log(self.good / (1 - self.good))
        for by_vote, vote in zip(self.chances.values(), pattern, strict=True):
            odds += log(by_vote[vote][0] / by_vote[vote][1])
        return 1 / (1 + exp(-odds))

    def posterior(self) -> Column:
        """Probability of good given all votes."""
        odds = F.lit(log(self.good / (1 - self.good)))
        for rule, by_vote in self.chances.items():
            weight = {v: log(g / b) for v, (g, b) in by_vote.items()}
            odds = odds + F.when(F.col(rule) > 0, weight[1]).when(F.col(rule) < 0, weight[-1]).otherwise(weight[0])
        return 1 / (1 + F.exp(-odds))


def estimate(voted: DataFrame, rules: list[str], steps: int = STEPS) -> Model:
    """Fit the model by expectation-maximisation over the counts of vote patterns.

    Starts from rules that seldom condemn a good document and each see a part of the bad
    ones.  Counts are smoothed by that start, so that empty tables and rules that always
    abstain give defined results too.  The patterns, three to the power of the number of
    rules at most, are counted once.
    """
    patterns = [(r[:-1], r[-1]) for r in voted.groupBy(*rules).count().collect()]
    start = {1: (0.93, 0.65), 0: (0.05, 0.05), -1: (0.02, 0.3)}
    model = Model(0.8, {r: dict(start) for r in rules})
    total = sum(n for _, n in patterns)
    for _ in range(steps):
        of_good, seen = 0.0, {(r, v): [0.0, 0.0] for r in rules for v in start}
        for pattern, n in patterns:
            good = n * model.chance(pattern)
            of_good += good
            for at in zip(rules, pattern, strict=True):
                seen[at][0] += good
                seen[at][1] += n - good
        model = Model((of_good + 8) / (total + 10), {r: {
            v: (NOISE + (1 - 3 * NOISE) * (seen[r, v][0] + 10 * g) / (of_good + 10),
                NOISE + (1 - 3 * NOISE) * (seen[r, v][1] + 10 * b) / (total - of_good + 10))
            for v, (g, b) in start.items()} for r in rules})
    return model


def judged(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without their texts, with the measures and ``quality``, the posterior probability of good.

    Every document gets a value, empty and null texts included.
    """
    rules = {f"__vote_{name}": vote.cast("int") for name, vote in votes().items()}
    voted = measured(docs, text).withColumns(rules).drop(
        text, "__capitals", "__marks", "__distinct", "__lines").transform(saved)
    return voted.withColumn("quality", estimate(voted, list(rules)).posterior()).drop(*rules)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures, quality and verdict of every document.

    ``base_failed`` marks texts of under 20 words, or with over 30 % of their words
    in repeated windows; these are never kept.
    """
    docs = judged(documents(spark, root).select("doc_id", "text"))
    n = F.col("n_words")
    failed = (n < 20) | (100 * F.col("n_repeat_words") > 30 * n)
    return docs.select("doc_id", *FEATURES, failed.alias("base_failed"),
                       (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")

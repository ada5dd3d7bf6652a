"""Quality filtering by weak supervision: many simple rules vote, none decides alone.

Each rule calls a text good or bad or abstains.  Expectation-maximisation over the
counts of all vote patterns estimates how often each rule is right about good and about
bad texts, without any labels.  A text is kept when its votes, weighed by these
accuracies, make it more likely good than bad.  All work is on DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chargeline.llm.tables import column, read, stored

SPACES = "\t\n\x0b\x0c\r"
SYMBOL = r"[#*$%&|<>]"
MARK = r"[^\p{L}\p{M}\p{N}\s]"
CAPITAL = r"\p{Lu}"
BARE_MARK = r"\s[^\p{L}\p{M}\p{N}\s]+(?=\s)"
SENTENCE_END = r"(?:[.!?]|[\u3002\uff01\uff1f\u0964\u061f])(?=\s|$)"

#: Words of the runs that should not occur twice in a text.
RUN = 8

#: A text fails outright below this many words, or above this percentage of words in repeated runs.
LEAST_WORDS, MOST_REPEATED_PCT = 20, 30

GOOD, BAD, ABSTAIN = 1, -1, 0

#: EM stops when no estimate moves by more than this, or after so many passes over the patterns.
TOLERANCE, PASSES = 1e-3, 40


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def joined(hashes: Column, step: int) -> Column:
    """Every hash combined with the one ``step`` places later."""
    return bind(hashes, lambda h: F.zip_with(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - step, F.lit(0))), F.slice(h, F.lit(step + 1), F.size(h)),
        lambda a, b: F.xxhash64(a, b)))


def run_hashes(words: Column) -> Column:
    """A hash for every run of eight words: words are paired, then pairs, then fours."""
    return joined(joined(joined(F.transform(words, lambda word: F.xxhash64(word)), 1), 2), 4)


def words_in_repeated_runs(words: Column) -> Column:
    """How many words lie in runs of eight words that the list holds more than once.

    Runs are compared by 64-bit hashes.  Only lists that repeat one are sorted to find
    the places of the repeats."""
    none = F.array().cast("array<int>")

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        repeats = bind(ordered, lambda runs: F.zip_with(
            F.slice(runs, F.lit(1), F.size(runs) - 1), F.slice(runs, F.lit(2), F.size(runs)),
            lambda a, b: F.when(a["run"] == b["run"], F.array(a["at"], b["at"])).otherwise(none)))
        return F.aggregate(
            F.sort_array(F.array_distinct(F.flatten(repeats))), F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
            lambda seen, at: F.struct((at + RUN).alias("end"),
                                      (seen["total"] + at + RUN - F.greatest(at, seen["end"])).alias("total")),
            lambda seen: seen["total"])

    return bind(run_hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measures(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the counts that the rules look at; null text counts as empty."""
    text = F.coalesce(column(text_column), F.lit(""))
    written = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES + " ", "") != "")
    rows = documents.select(
        column(id_column).alias("doc_id"), text.alias("text"), words_of(text).alias("words"),
        bind(written, lambda lines: F.struct(F.size(lines).alias("all"), F.size(F.array_distinct(lines)).alias("distinct"))).alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)),
        "n_dup_lines": F.col("lines.all") - F.col("lines.distinct"),
        "n_repeat_words": bind(F.col("words"), words_in_repeated_runs),
        "n_lines": F.col("lines.all"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_marks": F.regexp_count("text", F.lit(MARK)),
        "n_bare_marks": F.regexp_count("text", F.lit(BARE_MARK)),
        "n_capitals": F.regexp_count("text", F.lit(CAPITAL)),
        "n_sentence_ends": F.regexp_count("text", F.lit(SENTENCE_END)),
    }
    return rows.select("doc_id", *[count.cast("long").alias(name) for name, count in counts.items()])


def share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Votes on the columns of ``measures``."""
    symbols, capitals = share("n_symbols", "n_words"), share("n_capitals", "word_chars")
    marks, bare_marks = share("n_marks", "word_chars"), share("n_bare_marks", "n_words")
    length = share("word_chars", "n_words")
    repeated, lines = share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines")
    sentence = F.try_divide(F.col("n_words"), F.col("n_sentence_ends"))
    # The vocabulary of a natural text grows about as the root of its length.
    variety = F.coalesce(F.try_divide(F.col("n_distinct_words"), F.sqrt("n_words")), F.lit(0.0))
    return {
        "few_symbols": vote(symbols <= 0.02, symbols > 0.1),
        "few_capitals": vote(capitals <= 0.15, capitals > 0.4),
        "few_marks": vote(marks <= 0.1, marks > 0.14),
        "few_bare_marks": vote(bare_marks <= 0.05, bare_marks > 0.2),
        "word_length": vote(length.between(3, 12), ~length.between(2, 50)),
        "no_repeated_runs": vote(repeated <= 0.05, repeated > 0.3),
        "no_repeated_lines": vote(lines <= 0.1, lines > 0.4),
        "sentences": vote(sentence.between(3, 60), sentence.isNull() | ~sentence.between(2, 150)),
        "vocabulary": vote(variety >= 4, variety < 2),
    }


@dataclass(frozen=True)
class Accuracies:
    """Share of good texts, and per rule how often its votes on good and on bad texts are right."""

    prior: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def probability(self) -> Column:
        """P(good) given the vote columns."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule, right in self.on_good.items():
            wrong = 1 - self.on_bad[rule]
            odds += (F.when(column(rule) == GOOD, math.log(right / wrong))
                     .when(column(rule) == BAD, math.log((1 - right) / (1 - wrong))).otherwise(0.0))
        return 1 / (1 + F.exp(-odds))

    def distance(self, other: Accuracies) -> float:
        return max(abs(a - b) for a, b in zip(
            [self.prior, *self.on_good.values(), *self.on_bad.values()],
            [other.prior, *other.on_good.values(), *other.on_bad.values()]))


def estimate_accuracies(votes: DataFrame, rules: list[str], tolerance: float = TOLERANCE, passes: int = PASSES) -> Accuracies:
    """Expectation-maximisation on vote columns.

    Rows only enter as counts per vote pattern, of which there are at most 3 to the
    power of the number of rules, whatever the number of texts.  The estimates start from
    rules that seldom blame a good text and each find only some of the bad ones, because
    bad texts differ in what is wrong with them.  A few imagined votes keep every
    estimate between 0 and 1, also without rows or where a rule never votes."""
    patterns = stored(votes.groupBy(*[column(r) for r in rules]).agg(F.count("*").alias("texts")).repartition(1), "vote-patterns")
    now = Accuracies(0.8, dict.fromkeys(rules, 0.99), dict.fromkeys(rules, 0.3))
    for _ in range(passes):
        good = F.col("texts") * now.probability()
        bad = F.col("texts") - good
        total = lambda weight, held: F.coalesce(F.sum(F.when(held, weight)), F.lit(0.0))
        sums = patterns.agg(
            total(good, F.lit(True)).alias("good"), total(bad, F.lit(True)).alias("bad"),
            *[F.array(total(good, column(r) == GOOD), total(good, column(r) != ABSTAIN),
                      total(bad, column(r) == BAD), total(bad, column(r) != ABSTAIN)).alias(f"rule {i}")
              for i, r in enumerate(rules)]).first()
        seen = {r: sums[f"rule {i}"] for i, r in enumerate(rules)}
        better = Accuracies((sums["good"] + 8) / (sums["good"] + sums["bad"] + 10),
                            {r: (right + 9.9) / (of + 10) for r, (right, of, _, _) in seen.items()},
                            {r: (right + 3) / (of + 10) for r, (_, _, right, of) in seen.items()})
        moved, now = now.distance(better), better
        if moved <= tolerance:
            break
    return now


def judged(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           rules: dict[str, Column] | None = None) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``p_good`` and the votes by rule.

    Null, empty and blank texts have no words and fail.  Rows that repeat a document are
    judged each for itself and count each in the estimates.  An empty table gives an
    empty result; other columns are ignored.
    """
    rules = default_rules() if rules is None else rules
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PCT * F.col("n_words"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    votes = stored(measures(documents, id_column, text_column)
                   .select(*counts, failed.alias("base_failed"), *[v.alias(name) for name, v in rules.items()]), "rule-votes")
    accuracies = estimate_accuracies(votes, list(rules))
    return (votes.withColumn("p_good", accuracies.probability())
            .select(*counts, "base_failed", (~F.col("base_failed") & (F.col("p_good") >= 0.5)).alias("kept"), "p_good",
                    F.create_map(*[x for r in rules for x in (F.lit(r), column(r))]).alias("votes")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of a corpus are well-formed prose, worth training on."""
    return judged(read(spark, folder, "documents"))

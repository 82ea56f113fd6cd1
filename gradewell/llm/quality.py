"""Document quality by weak supervision. Built-in functions only.

Each rule votes for or against a document, or abstains. No labels are needed: expectation-maximisation learns from
how the rules agree across the corpus how far each can be trusted (Dawid and Skene, 1979). A document is kept if it
is probably good given all its votes, so one failed rule that is often wrong does not remove it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from gradewell.llm import corpus
from gradewell.llm.arrays import bind_once
from gradewell.llm.words import WHITESPACE_CHARS
from gradewell.storage.scratch import stage

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# The table of vote patterns, which is all that the fit reads, has at most 3 ** MAX_RULES rows.
MAX_RULES = 11

_PRIOR_DOCUMENTS = 10
_MAX_ITERATIONS = 200
_SENTENCE_END_PATTERN = r"[.!?…。！？][\p{P}\s]*$"


@dataclass(frozen=True)
class QualityRule:
    """Votes on a `measure`, SQL over the columns of `text_statistics`. It abstains if neither test holds."""

    name: str
    measure: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        """`GOOD`, `BAD` or `ABSTAIN`."""
        is_good, is_bad = (
            expr(f"({self.measure}) {test}") for test in (self.good_if, self.bad_if)
        )
        return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", "<= 0.02", "> 0.1"),
    QualityRule(
        "non_letters", "try_divide(n_non_letters, word_chars)", "<= 0.1", "> 0.25"
    ),
    QualityRule(
        "letterless_words",
        "try_divide(n_letterless_words, n_words)",
        "<= 0.05",
        "> 0.2",
    ),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", "<= 0.1", "> 0.4"),
    QualityRule(
        "exclamations", "try_divide(n_exclamations, n_words)", "<= 0.05", "> 0.3"
    ),
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        "BETWEEN 3.5 AND 7",
        "NOT BETWEEN 3 AND 10",
    ),
    QualityRule(
        "short_words",
        "if(n_words >= 20, try_divide(n_short_words, n_words), NULL)",
        ">= 0.15",
        "< 0.05",
    ),
    QualityRule(
        "doubled_words", "try_divide(n_doubled_words, n_words)", "<= 0.05", "> 0.2"
    ),
    QualityRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", "<= 0.05", "> 0.2"
    ),
    QualityRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", "<= 0.1", "> 0.4"
    ),
    QualityRule(
        "finished_lines", "try_divide(n_finished_lines, n_lines)", ">= 0.8", "< 0.3"
    ),
)


@dataclass(frozen=True)
class VoteModel:
    """The share of good documents, and how often each rule is right when it votes on a good and on a bad one."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def assumed(cls, n_rules: int) -> "VoteModel":
        """The belief before any data: a rule rarely objects to a good document, and sees only some kinds of junk."""
        return cls(0.8, (0.98,) * n_rules, (0.3,) * n_rules)

    @property
    def parameters(self) -> tuple[float, ...]:
        """All estimates in a row."""
        return (self.good_share, *self.right_on_good, *self.right_on_bad)

    @property
    def prior_log_odds(self) -> float:
        """The log odds that a document without any votes is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def weights(self) -> list[dict[int, float]]:
        """For each rule, what each vote adds to those log odds."""
        return [
            {
                GOOD: math.log(on_good / (1 - on_bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - on_good) / on_bad),
            }
            for on_good, on_bad in zip(self.right_on_good, self.right_on_bad)
        ]

    def probability(self, votes: Column) -> Column:
        """The posterior probability that a document with this array of votes is good."""
        log_odds = lit(self.prior_log_odds)
        for at, weight in enumerate(self.weights()):
            log_odds += (
                when(votes[at] == GOOD, weight[GOOD])
                .when(votes[at] == BAD, weight[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def score_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """One row per document: its `text_statistics`, `votes`, `quality` probability, `base_failed` and `kept`.

    `base_failed` marks texts that are too short or too repetitive to be kept whatever the votes; null and empty
    texts are among them. The others are kept from `min_probability` on, a tie included. Rows with null or repeated
    ids are judged and counted like any other. Extra columns are ignored, and an empty table gives an empty result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules")
    voted = stage(compute_text_statistics(documents)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    model = fit_vote_model(voted.groupBy("votes").count().collect(), len(rules))
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    judged = voted.withColumns(
        {"quality": model.probability(col("votes")), "base_failed": base_failed}
    )
    return judged.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def fit_vote_model(
    patterns: Sequence[tuple[Sequence[int], int]], n_rules: int
) -> VoteModel:
    """Fit the model to pairs of a vote pattern and the number of documents that have it.

    Estimates are drawn toward the assumed model by a few imagined documents, and no rule may come out as worse than
    chance. That keeps a corpus without any junk from being split into a good and a bad half.
    """
    patterns = sorted(patterns)
    assumed = model = VoteModel.assumed(n_rules)
    for _ in range(_MAX_ITERATIONS):
        weights = model.weights()
        good, bad = (
            [dict.fromkeys(weight, 0.0) for weight in weights] for _ in range(2)
        )
        for votes, count in patterns:
            log_odds = model.prior_log_odds + sum(
                weight[vote] for weight, vote in zip(weights, votes)
            )
            as_good = count / (1 + math.exp(-log_odds))
            for rule, vote in enumerate(votes):
                good[rule][vote] += as_good
                bad[rule][vote] += count - as_good

        on_good = [
            _estimate_smoothed_probability(seen[GOOD], seen[BAD], belief)
            for seen, belief in zip(good, assumed.right_on_good)
        ]
        on_bad = [
            _estimate_smoothed_probability(seen[BAD], seen[GOOD], belief)
            for seen, belief in zip(bad, assumed.right_on_bad)
        ]
        on_bad = [max(right, 1 - other) for right, other in zip(on_bad, on_good)]
        good_share = _estimate_smoothed_probability(
            sum(good[0].values()), sum(bad[0].values()), assumed.good_share
        )
        previous = model
        model = VoteModel(good_share, tuple(on_good), tuple(on_bad))
        if math.dist(previous.parameters, model.parameters) < 1e-7:
            break
    return model


def _estimate_smoothed_probability(part: float, rest: float, belief: float) -> float:
    share = (part + _PRIOR_DOCUMENTS * belief) / (part + rest + _PRIOR_DOCUMENTS)
    return min(max(share, 1e-4), 1 - 1e-4)


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """`doc_id` and the counts that the rules look at, from one pass over each text.

    Words are runs of anything but white space, and lines count if they hold a word. `n_dup_lines` are equal to an
    earlier line, `n_doubled_words` to the word before, and `n_repeat_words` lie in a run of `REPEAT_WINDOW` words
    that the text has more than once.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    split = documents.select(
        col("doc_id").cast("long"), corpus.get_sanitized_text().alias("text")
    ).withColumns(
        {
            "words": regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+"), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
            ),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_finished_lines": size(
            F.filter(
                lines, lambda line: substring(line, -4, 4).rlike(_SENTENCE_END_PATTERN)
            )
        ),
        "n_non_letters": regexp_count(
            text, lit(rf"[^a-z{WHITESPACE_CHARS}\p{{L}}\p{{M}}]")
        ),
        "n_letterless_words": regexp_count(text, lit(r"(?<!\S)[^a-z\s\p{L}]++(?!\S)")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
        "n_short_words": regexp_count(text, lit(r"(?<!\S)\p{L}{1,3}+(?!\S)")),
        "n_doubled_words": size(
            F.filter(words, lambda word, at: word == get(words, at - 1))
        ),
    }
    return split.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Most texts have no two windows with the same hash. In the others, windows are sorted and compared in full."""

    def window(at: Column) -> list[Column]:
        return [words[at + step] for step in range(REPEAT_WINDOW)]

    def describe(hashed: Column, at: Column) -> Column:
        return struct(
            hashed.alias("hash"),
            concat_ws(" ", *window(at)).alias("phrase"),
            at.alias("start"),
        )

    def with_twin(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before, after = (get(ordered, at + step)["phrase"] for step in (-1, 1))
            return (entry["phrase"] == before) | (entry["phrase"] == after)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def coverage(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(added, lit(0), lambda total, more: total + more)

    def count(hashes: Column) -> Column:
        exact = bind_once(
            bind_once(sort_array(transform(hashes, describe)), with_twin), coverage
        )
        return when(size(array_distinct(hashes)) < size(hashes), exact).otherwise(0)

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    hashes = transform(starts, lambda at: xxhash64(*window(at)))
    return when(size(words) > REPEAT_WINDOW, bind_once(hashes, count)).otherwise(0)

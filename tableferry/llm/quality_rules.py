"""Weakly supervised quality filtering: rules vote, and their accuracies are learnt without labels.

Each rule labels a document good or bad, or abstains. Assuming independent errors,
expectation-maximisation (EM) estimates rule accuracies from their agreement (Dawid and Skene, 1979).
Documents are filtered on the posterior probability of being good, so no single rule can reject one.

Metrics and scores are computed with built-in Spark functions, without shuffling any words.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.errors import OptionError
from tableferry.frames import prevent_inlining
from tableferry.llm.tasks import document_id, settle, document_text
from tableferry.llm.words import WORD_PATTERN

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Fitting collects one count per vote combination to the driver: at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# The prior accuracy of each rule, and the prior's strength as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10
MAX_ACCURACY = 0.99

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for with as was on be by "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein "
    "de la le et les en un du une que est pour qui dans par au "
    "el y los del se las por con no una su para es al"
).split()

_POSITION_BITS = 31

# An alphabetic word with optional surrounding quotes or brackets and one trailing punctuation mark.
_PLAIN_WORD = r"""(?<!\S)["“«(]?\p{L}[\p{L}\p{M}'’-]*+["”»)]?[.,;:!?]?(?!\S)"""


@dataclass(frozen=True)
class Rule:
    """SQL predicates on ``compute_text_metrics`` columns. If neither holds, the rule abstains."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


# The absence of a defect is not evidence of prose, so defect rules never vote "good".
RULES = (
    Rule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    Rule(
        "function_words",
        "n_function_words < 0.03 * n_words",
        "n_function_words > 0.1 * n_words",
    ),
    Rule(
        "line_ends", "n_closed_lines < 0.2 * n_lines", "n_closed_lines > 0.7 * n_lines"
    ),
    Rule(
        "word_length",
        "word_chars < 3 * n_words OR word_chars > 10 * n_words",
        "word_chars > 4 * n_words AND word_chars < 8 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("punctuation_runs", "n_punctuation_runs > 0.1 * n_words"),
    Rule("capitals", "n_capital_runs > 0.3 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", "n_repeat_words > 0.3 * n_words"),
    Rule(
        "few_distinct_words",
        "n_distinct_words < least(0.5 * n_words, 3 * sqrt(n_words))",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and the estimated accuracy of each rule."""

    rules: Sequence[Rule]
    good_share: float
    accuracies: Sequence[float]

    def log_odds(self, votes: Sequence[int] | Sequence[Column]) -> float | Column:
        """Return the posterior log-odds given one vote per rule, as numbers or columns."""
        weighted_votes = (
            vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))

    def quality(self) -> Column:
        """Return the posterior probability that a document is good, given its text metrics."""
        return 1 / (1 + F.exp(-self.log_odds([rule.vote() for rule in self.rules])))


def judge_by_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return each row's text metrics with its posterior ``quality``, ``base_failed`` and ``kept``.

    ``base_failed`` flags documents that are too short or too repetitive to classify. The others
    are kept if their quality is at least ``min_quality``.

    A null text has no words and therefore fails. Rows are scored individually, so ids may be null
    or duplicated; every duplicate row counts towards the fit. Texts are never truncated, other
    columns are ignored, and empty input gives empty output.
    """
    metrics_df = settle(compute_text_metrics(documents))
    model = fit_label_model(metrics_df, rules)
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = metrics_df.withColumns(
        {"quality": model.quality(), "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
    )


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Compute the per-row metrics used by the rules. Lines without words do not count as lines."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(F.col("windows")),
        "n_lines": F.size(lines),
        "n_closed_lines": count_matches(r"""[.!?"”»][^\S\n]*+(?:\n|\z)"""),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_function_words": F.size(
            F.filter(words, lambda word: word.isin(FUNCTION_WORDS))
        ),
        "n_plain_words": count_matches(_PLAIN_WORD),
        "n_capital_runs": count_matches(r"\p{Lu}{2,}"),
        "n_punctuation_runs": count_matches(r"\p{Punct}{2,}"),
    }
    return (
        documents.select(document_id(), document_text())
        .withColumn(
            "words",
            prevent_inlining(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)),
        )
        .withColumn(
            "lines",
            prevent_inlining(
                F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD_PATTERN))
            ),
        )
        .withColumn("keys", prevent_inlining(_window_keys(words)))
        .withColumn(
            "windows", prevent_inlining(_find_colliding_windows(words, F.col("keys")))
        )
        .select(
            "doc_id",
            *(value.cast("bigint").alias(name) for name, value in metrics.items()),
        )
    )


def fit_label_model(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from the votes on all documents.

    The estimate depends only on the count of each vote combination, so a single aggregation is
    reused across all EM iterations.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise OptionError(f"give 1 to {MAX_RULES} rules")
    count_rows = (
        metrics_df.groupBy(F.array([rule.vote() for rule in rules])).count().collect()
    )
    combination_counts = dict(
        sorted((tuple(votes), count) for votes, count in count_rows)
    )
    model = LabelModel(rules, 0.5, [PRIOR_ACCURACY] * len(rules))
    for _ in range(200):
        previous_model = model
        model = _run_em_step(model, combination_counts)
        if math.dist(previous_model.accuracies, model.accuracies) < 1e-7:
            break
    return model


def _run_em_step(
    model: LabelModel, combination_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    """Run one EM iteration. Accuracies are clamped so that no rule is worse than chance."""
    expected_good, n_documents = 1.0, 2
    expected_correct = [PRIOR_ACCURACY * PRIOR_VOTES] * len(model.rules)
    vote_totals = [PRIOR_VOTES] * len(model.rules)
    for votes, count in combination_counts.items():
        posterior = 1 / (1 + math.exp(-model.log_odds(votes)))
        expected_good = expected_good + count * posterior
        n_documents = n_documents + count
        for rule_index, vote in enumerate(votes):
            if vote:
                expected_correct[rule_index] += count * (
                    posterior if vote > 0 else 1 - posterior
                )
                vote_totals[rule_index] += count
    accuracies = [
        min(max(correct / total, 0.5), MAX_ACCURACY)
        for correct, total in zip(expected_correct, vote_totals)
    ]
    return LabelModel(model.rules, expected_good / n_documents, accuracies)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _window_keys(words: Column) -> Column:
    """Return sorted trigram keys, with the hash in the high bits and the position in the low bits."""

    def build_key(word: Column, position: Column) -> Column:
        trigram_hash = F.xxhash64(word, words[position + 1], words[position + 2])
        return F.shiftleft(trigram_hash, _POSITION_BITS) + position

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(first_words, build_key))


def _find_colliding_windows(words: Column, keys: Column) -> Column:
    """Materialise only the trigrams with colliding hashes, sorted so duplicates are adjacent."""

    def has_collision(key: Column, index: Column) -> Column:
        adjacent_keys = key, F.get(keys, index - 1), F.get(keys, index + 1)
        current_hash, prev_hash, next_hash = (
            F.shiftright(value, _POSITION_BITS) for value in adjacent_keys
        )
        return (current_hash == prev_hash) | (current_hash == next_hash)

    def build_trigram(key: Column) -> Column:
        position = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        phrase = F.concat_ws(
            " ", words[position], words[position + 1], words[position + 2]
        )
        return F.struct(phrase.alias("phrase"), position.alias("place"))

    return F.sort_array(F.transform(F.filter(keys, has_collision), build_trigram))


def _count_words_in_repeats(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        prev_trigram = F.get(trigrams, index - 1)
        next_trigram = F.get(trigrams, index + 1)
        return (trigram.phrase == prev_trigram.phrase) | (
            trigram.phrase == next_trigram.phrase
        )

    repeated = F.filter(trigrams, is_repeated)
    positions = F.transform(
        repeated, lambda trigram: F.sequence(trigram.place, trigram.place + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))

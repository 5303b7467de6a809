"""Quality filtering with weak supervision.

Requiring every heuristic to pass drops good documents because of a single outlier metric. Instead, each rule votes
good, votes bad or abstains. Expectation-maximisation (EM) estimates each rule's accuracy on good and bad documents from
the votes alone (Dawid and Skene, 1979), and documents are filtered on their posterior probability of being good.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, exp, expr, lit, split, when

from tallyhouse.llm.execution import ship_library
from tallyhouse.llm.text_statistics import text_statistics
from tallyhouse.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# The model is fitted on vote pattern counts, which are collected to the driver if patterns * rules is within this limit.
COLLECTED_VOTES = 4_000_000

_BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# Prior accuracy of each rule, and the weight of that prior as a pseudo-count of documents.
_PRIOR_ACCURACY, _PRIOR_WEIGHT = 0.7, 4.0
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes on ``measure``, a SQL expression over the text statistics.

    The rule votes good inside the closed range ``good`` and bad outside the wider range ``tolerated``. It abstains if
    the measure falls between the two or is null, or if the text has fewer than ``min_words`` words.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]
    min_words: int = 1

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        measure = when(col("n_words") >= self.min_words, expr(self.measure))
        return (
            when(measure.between(*self.good), GOOD)
            .when(~measure.between(*self.tolerated), BAD)
            .otherwise(ABSTAIN)
        )


DEFAULT_RULES = (
    Rule("length", "n_words", good=(50, math.inf), tolerated=(20, math.inf)),
    Rule("word_length", "word_chars / n_words", good=(3, 10), tolerated=(2.5, 12)),
    Rule("symbols", "n_symbols / n_words", good=(0, 0.02), tolerated=(0, 0.1)),
    Rule(
        "duplicate_lines",
        "n_dup_lines / nullif(n_lines, 1)",
        good=(0, 0.1),
        tolerated=(0, 0.3),
    ),
    Rule(
        "repeated_passages",
        "n_repeat_words / n_words",
        good=(0, 0.05),
        tolerated=(0, 0.2),
    ),
    Rule(
        "non_letters", "n_non_letters / word_chars", good=(0, 0.12), tolerated=(0, 0.25)
    ),
    Rule(
        "words_with_letters",
        "n_letter_words / n_words",
        good=(0.9, 1),
        tolerated=(0.8, 1),
    ),
    Rule("capitals", "n_upper_words / n_words", good=(0, 0.1), tolerated=(0, 0.4)),
    Rule(
        "function_words",
        "n_short_words / n_words",
        good=(0.15, 0.7),
        tolerated=(0.08, 0.9),
        min_words=20,
    ),
    Rule(
        "sentences",
        "n_sentence_ends / n_words",
        good=(0.02, 0.3),
        tolerated=(0.002, 0.5),
        min_words=40,
    ),
    Rule(
        "commonest_word",
        "top_word_count / n_words",
        good=(0, 0.15),
        tolerated=(0, 0.3),
        min_words=20,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy when it votes on good and on bad documents."""

    rules: tuple[Rule, ...]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good, and the log-odds weights of each rule's good and bad votes.

        Rules that perform worse than chance are ignored rather than inverted, which also prevents label switching.
        """
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return (
            math.log(self.good_share / (1 - self.good_share)),
            good_weights.clip(min=0),
            bad_weights.clip(max=0),
        )

    def posterior(self) -> Column:
        """Return the probability that a document is good, given the votes on its text statistics."""
        prior, good_weights, bad_weights = self.log_odds()
        logit = lit(prior)
        for rule, good_weight, bad_weight in zip(
            self.rules, good_weights.tolist(), bad_weights.tolist(), strict=True
        ):
            logit += lit([bad_weight, 0.0, good_weight])[rule.vote() - BAD]
        return 1 / (1 + exp(-logit))


def fit_label_model(
    stats_df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> LabelModel:
    """Estimate the accuracies of ``rules`` from their votes on all rows of ``stats_df``, scanning it once.

    If there are too many distinct vote patterns to collect to the driver, each EM iteration runs as a Spark job over
    the patterns instead. Both paths produce the same model.
    """
    if not rules:
        raise ValueError("at least one rule must vote")
    # Grouping by a string is faster than grouping by an array.
    pattern_key = concat_ws(",", *[rule.vote().cast("string") for rule in rules]).alias(
        "votes"
    )
    counts_df = stats_df.groupBy(pattern_key).count()
    patterns = materialize(
        counts_df.withColumn("votes", split("votes", ",").cast("array<tinyint>"))
    )
    if patterns.count() * len(rules) <= COLLECTED_VOTES:
        return _maximise_likelihood(
            tuple(rules), partial(_expected_votes, patterns.toArrow(), len(rules))
        )
    ship_library(stats_df.sparkSession)
    return _maximise_likelihood(
        tuple(rules), partial(_expected_votes_on_executors, patterns, len(rules))
    )


def _expected_votes(
    patterns: pa.Table | pa.RecordBatch, n_rules: int, model: LabelModel | None
) -> np.ndarray:
    """Compute the E-step: expected document counts by class (good, bad), vote (good, bad, abstain) and rule."""
    votes = pc.list_flatten(patterns["votes"]).to_numpy().reshape(-1, n_rules)
    counts = patterns["count"].to_numpy()
    good_mask, bad_mask = votes == GOOD, votes == BAD
    if model is None:
        # Initialise from a soft all-must-pass filter to fix which of the two latent classes is the good one.
        p_good = 0.5 ** bad_mask.sum(axis=1)
    else:
        prior, good_weights, bad_weights = model.log_odds()
        p_good = (
            1 + np.tanh((prior + good_mask @ good_weights + bad_mask @ bad_weights) / 2)
        ) / 2
    class_counts = np.array([counts * p_good, counts * (1 - p_good)])
    return np.stack(
        [class_counts @ mask for mask in (good_mask, bad_mask, votes == ABSTAIN)],
        axis=1,
    )


def _expected_votes_on_executors(
    patterns: DataFrame, n_rules: int, model: LabelModel | None
) -> np.ndarray:
    def compute_batch_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected = _expected_votes(batch, n_rules, model).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(expected)), "documents": expected}
            )

    sums = (
        patterns.mapInArrow(compute_batch_counts, "cell long, documents double")
        .groupBy("cell")
        .sum("documents")
        .collect()
    )
    return np.reshape([doc_count for _, doc_count in sorted(sums)], (2, 3, n_rules))


def _maximise_likelihood(
    rules: tuple[Rule, ...], e_step: Callable[[LabelModel | None], np.ndarray]
) -> LabelModel:
    def estimate_accuracy(correct: np.ndarray, incorrect: np.ndarray) -> np.ndarray:
        return (correct + _PRIOR_WEIGHT * _PRIOR_ACCURACY) / (
            correct + incorrect + _PRIOR_WEIGHT
        )

    expected = e_step(None)
    for _ in range(_MAX_ITERATIONS):
        (true_pos, false_neg, _), (false_pos, true_neg, _) = expected
        n_good, n_bad = expected[:, :, 0].sum(axis=1)
        good_share = (n_good + 1) / (n_good + n_bad + 2)
        model = LabelModel(
            rules,
            good_share,
            estimate_accuracy(true_pos, false_neg),
            estimate_accuracy(true_neg, false_pos),
        )
        previous, expected = expected, e_step(model)
        if np.allclose(previous, expected, rtol=0, atol=_TOLERANCE * (n_good + n_bad)):
            break
    return model


def apply_quality_rules(
    docs_df: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept``, ``quality_probability`` and ``voted_bad`` per row.

    ``base_failed`` flags texts with fewer than ten words or more than 20% of their words in repeated passages; these
    are rejected regardless of the votes. Other texts are ``kept`` if their probability is at least ``min_probability``.
    ``voted_bad`` lists the rules that voted bad.

    Null or empty texts have all-zero statistics, get no votes and fail the base check. Long texts are not truncated.
    Duplicate rows and rows with a null id are scored like any other and included in the fit. Other columns are ignored,
    and empty input gives an empty result.
    """
    stats_df = materialize(text_statistics(docs_df))
    probability = fit_label_model(stats_df, rules).posterior()
    failed_rule_names = [when(rule.vote() == BAD, rule.name) for rule in rules]
    return stats_df.withColumns(
        {
            "base_failed": expr(_BASE_FAILED),
            "kept": ~expr(_BASE_FAILED) & (probability >= min_probability),
            "quality_probability": probability,
            "voted_bad": concat_ws(",", *failed_rule_names),
        }
    )

"""Filter documents with fixed base rules and a learned decision list, entirely in Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.decision_list import Rule, first_match, learn_rules
from changeflow.llm.sampling import labelled_sample
from changeflow.llm.text_statistics import text_statistics
from changeflow.llm.texts import whole_text
from changeflow.operators.columns import flatten


@dataclass(frozen=True)
class BaseRules:
    """Fixed thresholds that every document must meet, regardless of the learned rules."""

    least_words: int = 20
    most_repeated_percent: int = 30

    def failed(self) -> Column:
        """Return whether a ``text_statistics`` row is too short or too repetitive."""
        is_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.most_repeated_percent * F.col("n_words")
        return (F.col("n_words") < self.least_words) | is_repetitive


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    base: BaseRules = BaseRules(),
    max_rows: int = 10_000,
) -> list[Rule]:
    """Learn additional rejection rules from ``labels`` (``doc_id``, ``label``; 1 is good).

    Collects statistics for at most ``max_rows`` documents selected by ``labelled_sample``. Returns
    no rules unless both classes have examples that pass the base rules.
    """
    sample = labelled_sample(docs, labels, max_rows)
    stats = flatten(sample, text_statistics(F.col("text")), "draw", "label", "weight")
    features = _rule_features()
    train_df = stats.where(~base.failed()).select(
        "draw", "label", "weight", *features.values()
    )
    matrix = np.array(sorted(train_df.collect()), dtype=float).reshape(
        -1, len(train_df.columns)
    )
    _, label, weight, *feature_values = matrix.T
    return learn_rules(dict(zip(features, feature_values)), label == 0, weight)


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], base: BaseRules = BaseRules()
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics``, ``base_failed``, ``kept`` and ``rule`` per row.

    ``rule`` describes the first learned rule that rejects the text, or is null. Null and empty
    texts have counts of 0 and fail the base rules; a text exactly at a base threshold passes.
    Duplicate rows are preserved, empty input gives empty output, and extra columns are ignored.
    Runs in O(n log n) time for a text of n words, without a shuffle.
    """
    stats = flatten(
        docs.select("doc_id", "text"), text_statistics(whole_text()), "doc_id"
    )
    rule = first_match(rules, _rule_features())
    return stats.withColumns(
        {
            "base_failed": base.failed(),
            "kept": ~base.failed() & rule.isNull(),
            "rule": rule,
        }
    )


def _rule_features() -> dict[str, Column]:
    """Return the feature expressions available to rules, keyed by name."""
    word_count = F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / word_count,
        "stutters_per_word": F.col("n_stutters") / word_count,
        "repeated_share": F.col("n_repeat_words") / word_count,
        "dup_lines_per_word": F.col("n_dup_lines") / word_count,
        "mean_word_length": F.col("word_chars") / word_count,
        "n_words": F.col("n_words"),
    }

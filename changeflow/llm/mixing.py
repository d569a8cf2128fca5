"""Sample documents to match target token shares across several dimensions at once.

Token counts are aggregated per cell: one combination of dimension values, such as source, language
and topic. Iterative proportional fitting (Deming and Stephan, 1940) then rakes the cell weights to
each dimension's targets in turn. Everything runs in Spark SQL, and whole documents are never
grouped. Marginals use partial aggregation and are joined back, so a value can span millions of cells.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.sampling import uniform_draw
from changeflow.llm.side_tables import materialize_for_join
from changeflow.llm.texts import WORD_PATTERN, bind_once, whole_text
from changeflow.operators.joins import join_on_keys
from changeflow.sources.scratch import IterationCheckpointer, materialize_with_metric

OTHER_TOPIC = "general"

_MAX_WEIGHT = 1e6

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Tempered:
    """Shares proportional to ``tokens ** power``: 1 keeps the input distribution, 0 is uniform."""

    power: float


@dataclass(frozen=True)
class Mixture:
    """Settings for sampling ``token_fraction`` of all tokens, with target shares per dimension.

    Each dimension is a column whose target is ``Tempered`` or a mapping of values to relative
    shares. Values that are missing from the mapping or have no tokens get a share of zero.
    Raking stops when a sweep changes at most ``tolerance`` of the sample, or after ``max_sweeps``.
    """

    targets: Mapping[str, Tempered | Mapping[str | None, float]]
    token_fraction: float
    seed: int = 0
    tolerance: float = 1e-3
    max_sweeps: int = 30

    def __post_init__(self) -> None:
        if not self.targets or not 0 < self.token_fraction <= 1:
            raise ValueError(
                "a mixture needs a dimension, and a fraction above 0 and at most 1"
            )


def describe_documents(
    docs: DataFrame, topics: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``topic`` and ``n_tokens`` (word count) per row.

    The topic is the one with the most keywords found in the text as case-insensitive substrings.
    Ties go to the first topic listed. Null texts and texts with no match are ``general``.
    """
    n_tokens = (
        F.regexp_count(whole_text(), F.lit(WORD_PATTERN)).cast("long").alias("n_tokens")
    )
    topic = _classify_topic(F.col("text"), topics).alias("topic")
    return docs.select("doc_id", "source", "lang", topic, n_tokens)


def rake(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each cell's dimensions, ``n_tokens`` and fitted sampling ``probability``.

    Sampling is without replacement, so probabilities are capped at 1 and other cells compensate. A
    value with too few tokens for its target is fully sampled, and the shortfall is left unfilled.
    Null is a regular dimension value. Null and negative token counts are treated as 0. Values with
    no tokens are excluded, unless the total is 0, in which case every cell gets ``token_fraction``.
    """
    keys = [f"key_{index}" for index in range(len(mixture.targets))]
    counts = docs.select(*mixture.targets, F.greatest("n_tokens", F.lit(0))).toDF(
        *keys, "tokens"
    )
    cells, total_tokens = materialize_with_metric(
        counts.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), F.sum("tokens")
    )
    cells = cells.withColumn("weight", F.lit(float(mixture.token_fraction)))
    if total_tokens:
        budget = mixture.token_fraction * total_tokens
        with_targets = _with_targets(
            cells, dict(zip(keys, mixture.targets.values())), budget
        )
        cells = _rake_weights(
            with_targets, keys, mixture.tolerance * budget, mixture.max_sweeps
        )
    fitted = cells.select(*keys, "tokens", _sampling_probability())
    return fitted.toDF(*mixture.targets, "n_tokens", "probability")


def mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``doc_id``, the dimensions, ``n_tokens``, ``probability`` and ``selected`` per row.

    The random draw depends only on the id and seed, so retries select the same documents.
    Duplicate rows are all counted and are selected together. Empty input gives empty output, and
    extra columns are ignored. The input is scanned twice, so materialize it first if it is costly.
    """
    dimensions = list(mixture.targets)
    rows = docs.select("doc_id", *dimensions, "n_tokens")
    probabilities = materialize_for_join(rake(rows, mixture).drop("n_tokens"))
    selected = uniform_draw("doc_id", F.lit(mixture.seed)) < F.col("probability")
    return join_on_keys(rows, probabilities, dimensions, "inner").withColumn(
        "selected", selected
    )


def sample_documents(
    docs: DataFrame, topics: Mapping[str, Sequence[str]], mixture: Mixture
) -> DataFrame:
    """Return the full input rows that ``mix`` would select from ``describe_documents``.

    Each row is sampled within its partition using its cell's probability. Texts are scanned twice
    but not shuffled, and rows with duplicate or null ids are evaluated individually.
    """
    dimensions = list(mixture.targets)
    cells = materialize_for_join(
        rake(describe_documents(docs, topics), mixture).drop("n_tokens")
    )
    dimension_cols = {"source": docs["source"], "lang": docs["lang"]}
    dimension_cols["topic"] = _classify_topic(docs["text"], topics)
    # Struct equality is null-safe for the individual fields.
    join_key = F.struct(*(dimension_cols[name].alias(name) for name in dimensions))
    matches_cell = join_key == F.struct(*(cells[name] for name in dimensions))
    is_sampled = (
        uniform_draw(docs["doc_id"], F.lit(mixture.seed)) < cells["probability"]
    )
    return docs.join(cells, matches_cell & is_sampled, "left_semi")


def _classify_topic(text: Column, topics: Mapping[str, Sequence[str]]) -> Column:
    def score_topic(
        lowered: Column, rank: int, topic: str, keywords: Sequence[str]
    ) -> Column:
        matches = [
            lowered.contains(keyword.lower()).cast("int") for keyword in keywords
        ]
        fields = {
            "found": sum(matches, F.lit(0)),
            "priority": F.lit(-rank),
            "topic": F.lit(topic),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def select_best_topic(lowered: Column) -> Column:
        ranked = enumerate([(OTHER_TOPIC, ()), *topics.items()])
        return F.array_max(
            F.array(*(score_topic(lowered, rank, *entry) for rank, entry in ranked))
        )

    return bind_once(F.lower(whole_text(text)), select_best_topic)["topic"]


def _with_targets(cells: DataFrame, targets: Mapping, budget: float) -> DataFrame:
    """Add a column per dimension with the target token count for the cell's value."""
    joined, token_count = cells, F.sum("tokens")
    for key, target in targets.items():
        share = F.when(
            token_count > 0, _relative_share(F.col(key), token_count, target)
        ).otherwise(0.0)
        per_cell = share / F.count("*")
        shares = cells.groupBy(key).agg(
            share.alias(f"{key}_target"), per_cell.alias(f"{key}_part")
        )
        joined = join_on_keys(joined, shares, [key], "inner")
    cells, share_totals = materialize_with_metric(
        joined, F.array(*(F.sum(f"{key}_part") for key in targets))
    )
    scaled_targets = {
        f"{key}_target": F.col(f"{key}_target") * (budget / total if total else 0.0)
        for key, total in zip(targets, share_totals)
    }
    return cells.withColumns(scaled_targets).drop(*(f"{key}_part" for key in targets))


def _relative_share(
    value: Column, token_count: Column, target: Tempered | Mapping
) -> Column:
    if isinstance(target, Tempered):
        return F.pow(token_count, target.power)
    share = F.when(F.lit(False), 0.0)
    for target_value, target_share in target.items():
        share = share.when(value.eqNullSafe(target_value), float(target_share))
    return share.otherwise(0.0)


def _rake_weights(
    cells: DataFrame, keys: Sequence[str], tolerance: float, max_sweeps: int
) -> DataFrame:
    checkpointer = IterationCheckpointer()
    delta = F.abs(_sampling_probability() - F.col("before"))
    for _ in range(max_sweeps):
        updated = _run_raking_sweep(
            cells.withColumn("before", _sampling_probability()), keys
        )
        cells, token_delta = checkpointer.advance(
            updated, F.sum(F.col("tokens") * delta)
        )
        if token_delta <= tolerance:
            return cells
    _log.warning(
        "Raking has not settled after %d sweeps; the targets may conflict.", max_sweeps
    )
    return cells


def _run_raking_sweep(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    for key in keys:
        marginals = cells.groupBy(key).agg(
            F.sum(F.col("tokens") * _sampling_probability()).alias("sampled")
        )
        correction = F.zeroifnull(F.try_divide(f"{key}_target", "sampled"))
        weight = F.least(F.col("weight") * correction, F.lit(_MAX_WEIGHT))
        with_marginal = join_on_keys(cells, marginals, [key], "inner")
        cells = with_marginal.withColumn("weight", weight).drop("sampled")
    return cells


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))

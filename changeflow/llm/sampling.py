"""Deterministic random draws and size-limited samples of labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.texts import whole_text
from changeflow.sources.scratch import materialize_with_metric


def uniform_draw(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a stratified sample of at most ``max_rows`` documents, balanced if class sizes allow.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, labels without a matching
    document and documents with conflicting labels are ignored. Duplicate rows count once. The
    result has ``text``, ``label``, ``weight`` and ``draw``, a reproducible random sort key.
    """
    valid_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .where(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    materialized, class_sizes = materialize_with_metric(
        valid_labels,
        F.array(*(F.count_if(F.col("label") == label) for label in (0, 1))),
    )
    rates = [min(1.0, max_rows / 2 / max(size, 1)) for size in class_sizes]
    rate = F.lit(rates)[F.col("label")]
    weighted = materialized.withColumns(
        {"weight": 1 / rate, "draw": uniform_draw("doc_id") / rate}
    )
    sampled = (
        weighted.where(F.col("draw") < 1).orderBy("draw", "doc_id").limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "label", "weight", "draw")
        .agg(F.min(whole_text()).alias("text"))
    )

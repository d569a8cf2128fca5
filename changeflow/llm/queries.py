"""Predefined jobs over a corpus directory, each taking ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import corpus
from changeflow.llm.chat import format_chats
from changeflow.llm.corpus import Corpus, is_held_out
from changeflow.llm.decontamination import Benchmark, find_contamination
from changeflow.llm.jaccard import find_similarity_components
from changeflow.llm.language import fit_language_profiles, identify_languages
from changeflow.llm.quality_classifier import fit_quality
from changeflow.llm.quality_rules import apply_quality_rules, fit_quality_rules
from changeflow.llm.toxicity import REJECTION_THRESHOLD, fit_toxicity
from changeflow.llm.url_filter import apply_url_rules
from changeflow.sources.scratch import create_scratch_folder


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule."""
    rules = spark.createDataFrame(
        corpus.URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(Corpus(spark, data_dir).table("pages"), rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the compression-based classifier."""
    dataset = Corpus(spark, data_dir)
    classifier = fit_quality(
        dataset.table("documents"), dataset.training_labels("quality")
    )
    return _with_held_out(
        classifier.score(dataset.documents(), corpus.QUALITY_THRESHOLD)
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text, dropping partial snapshots of longer ones."""
    return format_chats(Corpus(spark, data_dir).table("conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    dataset = Corpus(spark, data_dir)
    rules = fit_quality_rules(
        dataset.table("documents"), dataset.training_labels("quality")
    )
    return apply_quality_rules(dataset.documents(), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity based on how its text windows compress."""
    dataset = Corpus(spark, data_dir)
    classifier = fit_toxicity(
        dataset.table("documents"), dataset.training_labels("toxic")
    )
    return _with_held_out(classifier.score(dataset.documents(), REJECTION_THRESHOLD))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return find_similarity_components(Corpus(spark, data_dir).documents())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language from its n-gram ranks."""
    docs = Corpus(spark, data_dir).documents()
    profiles = fit_language_profiles(docs.where(~is_held_out()))
    return _with_held_out(identify_languages(docs, profiles))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return an index built by reading them back."""
    return corpus.export_tokens(
        Corpus(spark, data_dir).table("documents"), create_scratch_folder(spark)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    dataset = Corpus(spark, data_dir)
    return find_contamination(
        dataset.documents(), Benchmark(dataset.table("benchmark"))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a balanced sample."""
    return corpus.sample_mixture(Corpus(spark, data_dir).documents())


def _with_held_out(df: DataFrame) -> DataFrame:
    return df.select("doc_id", is_held_out().alias("held_out"), *df.columns[1:])

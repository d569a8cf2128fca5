"""Pipeline that converts raw documents into token files for language model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder with the labels
and the benchmark. All stages but the last return the filtered documents with every column.
Every stage reads full texts, treats null text as empty and returns no rows for empty input.
Unused columns have no effect, regardless of their names. Duplicate rows are treated identically,
except that near-duplicate removal keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession

from changeflow.llm.corpus import MIXTURE, TOPICS, Corpus, export_tokens
from changeflow.llm.decontamination import Benchmark, remove_contaminated
from changeflow.llm.jaccard import remove_near_duplicates
from changeflow.llm.mixing import sample_documents
from changeflow.llm.toxicity import fit_toxicity, remove_toxic
from changeflow.sources.scratch import (
    IterationCheckpointer,
    scratch_scope,
    create_scratch_folder,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold. Null and empty texts are kept."""
    return remove_toxic(
        docs, fit_toxicity(docs, Corpus(spark, sf_dir).training_labels("toxic"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words are not clustered."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Null and empty texts are kept."""
    return remove_contaminated(
        docs, Benchmark(Corpus(spark, sf_dir).table("benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a sample balanced by source, language and topic, treating null as its own value."""
    return sample_documents(docs, TOPICS, MIXTURE)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return their index. Null or empty text yields only the end token.

    By default, files go to a new folder under ``spark.checkpoint.dir`` that lasts for the lifetime
    of the application. Set ``spark.changeflow.tokenFolder`` to use a persistent folder instead.
    """
    token_folder = spark.conf.get("spark.changeflow.tokenFolder", None)
    return export_tokens(docs, token_folder or create_scratch_folder(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the token file index.

    Each stage's output is checkpointed to Parquet and released once the next one is written.
    A stage's scratch data is cleaned up when the stage ends.
    """
    docs = Corpus(spark, sf_dir).documents()
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs, _ = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs

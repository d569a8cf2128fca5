"""Corpus table readers and default settings for the built-in jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.mixing import Mixture, Tempered, describe_documents, mix
from changeflow.llm.token_files import read_documents, write_token_files
from changeflow.llm.tokenizing import Vocabulary
from changeflow.llm.url_filter import ALLOW, BLOCK
from changeflow.sources import filesystem
from changeflow.sources.scratch import materialize

QUALITY_THRESHOLD = 0.7

# URL filter rules as (host, path, action).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]

# Keywords used to detect each topic.
TOPICS = {
    "legal": ("license", "copyright", "all rights reserved"),
    "technical": ("api_key", "password", "token", "secret", "function("),
    "contact": ("@", "http://", "https://"),
}

# Sample half of all tokens, flattening the source distribution most and the topic mix least.
MIXTURE = Mixture(
    {"topic": Tempered(0.9), "lang": Tempered(0.7), "source": Tempered(0.5)},
    token_fraction=0.5,
)


def load_vocabulary() -> Vocabulary:
    """Load the tokenizer used for token files from ``TOKENIZER_DIR``."""
    return Vocabulary.from_file("word_bpe_49k.json", end_id=1, is_word_based=True)


def sample_mixture(docs: DataFrame) -> DataFrame:
    """Compute document metadata and sample documents according to the default mixture."""
    return mix(materialize(describe_documents(docs, TOPICS)), MIXTURE)


def export_tokens(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    write_token_files(docs, output_dir, load_vocabulary())
    stored = read_documents(docs.sparkSession, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def is_held_out() -> Column:
    """Return a predicate matching the 25% of ``doc_id`` values held out from all training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


@dataclass(frozen=True)
class Corpus:
    """Reader for corpus tables, each stored as a file or directory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read one of ``documents``, ``labels``, ``pages``, ``benchmark`` or ``conversations``."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents, repartitioning a single small file so that all cores are used."""
        docs = self.table("documents")
        path = f"{self.folder}/documents.parquet"
        is_small_file = filesystem.is_file(self.spark, path) and (
            filesystem.size(self.spark, path) < 128 << 20
        )
        return (
            docs.repartition(self.spark.sparkContext.defaultParallelism)
            if is_small_file
            else docs
        )

    def training_labels(self, column: str) -> DataFrame:
        """Return ``doc_id`` and the given column as ``label``, excluding held-out documents."""
        labels = self.table("labels").where(~is_held_out())
        return labels.select("doc_id", F.col(column).alias("label"))

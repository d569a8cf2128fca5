"""Reports on editor activity, moderation and co-editing networks."""

from pyspark.sql import DataFrame, SparkSession

from changeflow.analytics import editors, moderation, networks, sketches
from changeflow.sources.datasets import Dataset
from changeflow.sources.partitioned import Partitioning, overwrite_table
from changeflow.sources.scratch import create_scratch_folder


def edit_volume_by_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes added and removed by bots and humans, and unpatrolled changes, per namespace."""
    return editors.edit_volume_by_namespace(Dataset(spark, data_dir).history())


def top_editors_per_wiki(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wiki's ten most active accounts and their share of its activity."""
    return editors.top_editors_per_wiki(Dataset(spark, data_dir).history())


def hot_pages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pages with the most human editors for each day."""
    return editors.hot_pages_daily(Dataset(spark, data_dir).history())


def unflagged_bot_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts not flagged as bots that generated ten or more events within one minute."""
    return editors.unflagged_bot_suspects(Dataset(spark, data_dir).history())


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the human editors who return on each day after their first active day."""
    return editors.editor_retention(Dataset(spark, data_dir).history())


def wiki_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the human editors shared between pairs of wikis."""
    return editors.wiki_editor_overlap(Dataset(spark, data_dir).history())


def approx_distinct_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per day and wiki, then estimate distinct editors and totals from them."""
    daily_sketches = sketches.editor_sketches(Dataset(spark, data_dir).history())
    return sketches.distinct_editors(
        overwrite_table(
            daily_sketches, create_scratch_folder(spark), Partitioning.whole()
        )
    )


def revert_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits reverted by the next revision, with the reverting user and time to revert."""
    return moderation.reverts(Dataset(spark, data_dir).history())


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of editors who repeatedly reverted each other on the same page and day."""
    return moderation.edit_wars(Dataset(spark, data_dir).history())


def log_action_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deletions, blocks, moves and each edit filter's actions per wiki."""
    return moderation.log_action_summary(Dataset(spark, data_dir).history())


def revision_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth of each revision's contiguous chain of captured ancestors."""
    return networks.revision_chains(Dataset(spark, data_dir).history())


def coediting_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of human editors linked by shared pages."""
    return networks.coediting_components(Dataset(spark, data_dir).history())


def editor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of human editors who edit the same pages."""
    return networks.editor_communities(Dataset(spark, data_dir).history())

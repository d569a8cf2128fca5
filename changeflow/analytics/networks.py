"""Graph analytics on revision chains, co-editing networks and entity mentions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.entities import extract_mentioned_ids
from changeflow.functions.events import all_not_null, is_human_page_change
from changeflow.operators.entities import filter_entity_events, join_entities
from changeflow.operators.graph import (
    communities,
    connected_components,
    find_root_ancestors,
    page_rank,
)
from changeflow.operators.joins import join_on_keys, with_group_size
from changeflow.operators.ranking import top_per_group
from changeflow.sources.scratch import materialize

_PAGE_KEYS = ["wiki", "title"]

# Revision runs are split at multiples of 2**22 to bound the size of each window partition.
_REVISION_BLOCK_BITS = 22


def revision_chains(events: DataFrame) -> DataFrame:
    """Return each revision with the root of its unbroken chain, its depth and the chain size.

    Most revisions directly follow the page's previous one, so a window function collapses these
    runs. Only the few edges between runs then need iterative traversal.
    """
    revisions = materialize(_with_revision_runs(_resolve_parent_revisions(events)))
    parents = revisions.select(
        "wiki",
        F.col("revision_id").alias("parent"),
        F.col("head").alias("ancestor"),
        (F.col("steps") + 1).alias("distance"),
    )
    run_heads = revisions.where((F.col("steps") == 0) & F.col("parent").isNotNull())
    edges = run_heads.withColumnRenamed("head", "node").join(
        parents, ["wiki", "parent"]
    )
    roots = find_root_ancestors(edges, ["wiki"]).withColumnRenamed("node", "head")

    chains = revisions.join(roots, ["wiki", "head"], "left").select(
        "wiki",
        "revision_id",
        F.coalesce("ancestor", "head").alias("root_revision"),
        (F.col("steps") + F.zeroifnull("distance")).alias("depth"),
    )
    return with_group_size(chains, ["wiki", "root_revision"], "chain_size")


def page_editors(events: DataFrame) -> DataFrame:
    """Return the distinct ``(wiki, title, user)`` rows for page changes made by humans."""
    return (
        events.where(is_human_page_change()).select("wiki", "title", "user").distinct()
    )


def coediting_components(events: DataFrame) -> DataFrame:
    """Find connected components of human co-editors, each labelled by its minimum username."""
    editors = materialize(page_editors(events))
    # Linking a page's editors to one representative gives the same components as linking all pairs.
    representatives = editors.groupBy(*_PAGE_KEYS).agg(F.min("user").alias("dst"))
    edges = join_on_keys(
        editors, representatives, _PAGE_KEYS, "inner"
    ).withColumnRenamed("user", "src")
    components = connected_components(edges).withColumnRenamed("node", "user")
    return _label_groups(editors, components, "component")


def editor_communities(events: DataFrame) -> DataFrame:
    """Return each human editor's community and the page edited by the most community members.

    The graph is bipartite, with editors and pages as nodes. A page with many editors thus adds one
    edge per editor instead of one per pair, and cannot force them all into one community.
    """
    editors = materialize(page_editors(events))
    coeditors = with_group_size(editors, _PAGE_KEYS, "editors").where(
        F.col("editors") > 1
    )
    edges = coeditors.select(
        F.xxhash64("user").alias("src"), F.xxhash64(*_PAGE_KEYS).alias("dst")
    )
    nodes = editors.select("user", F.xxhash64("user").alias("node")).distinct()
    members = _label_groups(
        editors, nodes.join(communities(edges), "node"), "community"
    )

    members_per_page = (
        editors.join(members, "user").groupBy("community", *_PAGE_KEYS).count()
    )
    main_pages = top_per_group(
        members_per_page, ["community"], [F.desc("count"), *_PAGE_KEYS], 1
    ).select(
        "community",
        F.col("wiki").alias("main_wiki"),
        F.col("title").alias("main_title"),
    )
    return join_on_keys(members, main_pages, ["community"], "inner")


def entity_mention_rank(events: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the PageRank and label of each entity in the graph of edit summary mentions."""
    mentions = filter_entity_events(events).select(
        F.col("qid").alias("src"),
        F.explode(extract_mentioned_ids(F.col("comment"))).alias("dst"),
    )
    ranks = page_rank(mentions).withColumnRenamed("node", "qid")
    return join_entities(ranks, entities).select("qid", "score", "label")


def _label_groups(
    editors: DataFrame, assignments: DataFrame, group_col: str
) -> DataFrame:
    """Label users with their group's minimum username and size; unassigned users are singletons."""
    singleton_key = F.when(F.col("leader").isNull(), F.col("user")).alias("loner")
    users = editors.select("user").distinct().join(assignments, "user", "left")
    users = materialize(users.select("user", "leader", singleton_key))
    groups = users.groupBy("leader", "loner").agg(
        F.min("user").alias(group_col), F.count("*").alias(f"{group_col}_size")
    )
    return join_on_keys(users, groups, ["leader", "loner"], "inner").drop(
        "leader", "loner"
    )


def _resolve_parent_revisions(events: DataFrame) -> DataFrame:
    """Return one row per revision, with the latest known earlier revision it references as parent."""
    new_revision = F.col("revision.new")
    old_revision = F.col("revision.old")
    candidates = events.where(all_not_null("wiki", "revision.new")).select(
        "wiki",
        new_revision.alias("revision_id"),
        F.least(old_revision, new_revision).alias("named"),
        F.xxhash64("title").alias("page"),
    )
    known_revisions = candidates.select(
        "wiki", F.col("revision_id").alias("named")
    ).distinct()
    is_parent = F.col("is_known") & (F.col("named") < F.col("revision_id"))
    return (
        join_on_keys(
            candidates,
            known_revisions.withColumn("is_known", F.lit(True)),
            ["wiki", "named"],
            "left",
        )
        .groupBy("wiki", "revision_id")
        .agg(
            F.max(F.when(is_parent, F.col("named"))).alias("parent"),
            F.min("page").alias("page"),
        )
    )


def _with_revision_runs(revisions: DataFrame) -> DataFrame:
    """Group consecutive revisions into runs, adding the run start (``head``) and offset (``steps``)."""
    block = F.shiftright("revision_id", _REVISION_BLOCK_BITS)
    revision_window = Window.partitionBy("wiki", "page", block).orderBy("revision_id")
    continues_run = F.col("parent") == F.lag("revision_id").over(revision_window)
    run_head = F.when(
        ~F.col("continues").eqNullSafe(True), F.struct("revision_id", "place")
    )
    return (
        revisions.withColumns(
            {"continues": continues_run, "place": F.row_number().over(revision_window)}
        )
        .withColumn("run", F.last(run_head, ignorenulls=True).over(revision_window))
        .select(
            "wiki",
            "revision_id",
            "parent",
            F.col("run.revision_id").alias("head"),
            (F.col("place") - F.col("run.place")).cast("long").alias("steps"),
        )
    )

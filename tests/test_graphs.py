"""Test graph algorithms against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from changeflow.analytics import networks
from changeflow.operators.graph import connected_components, find_root_ancestors
from changeflow.queries.editors import coediting_components, editor_communities
from changeflow.queries.entities import entity_mention_rank
from tests.builders import history, table
from tests.comparison import to_multiset, run_sql, to_tuples

EDITORS_BY_PAGE = """
    SELECT list(DISTINCT "user") FROM change_history
    WHERE type IN ('edit', 'new') AND bot IS NOT TRUE AND wiki || title || "user" IS NOT NULL
    GROUP BY wiki, title
"""

MENTIONS = r"""
    SELECT DISTINCT qid, unnest(regexp_extract_all(comment, '\[\[(Q[0-9]+)\]\]', 1))
    FROM {{ history_entities }}
"""


def merge_overlapping_groups(groups):
    """Merge overlapping groups into disjoint sets."""
    result = []
    for group in map(frozenset, groups):
        overlapping = [other for other in result if other & group]
        result = [other for other in result if not other & group] + [
            group.union(*overlapping)
        ]
    return set(result)


def group_by_label(labelled_members):
    groups = defaultdict(set)
    for member, label in labelled_members:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def modularity(pages, community_by_editor):
    """Compute co-editing graph modularity, with each shared page adding 1 to an editor's degree."""
    internal_weight, degrees = 0.0, Counter()
    for editors in pages:
        for src, dst in permutations(editors, 2):
            degrees[community_by_editor[src]] += 1 / (len(editors) - 1)
            internal_weight += (
                community_by_editor[src] == community_by_editor[dst]
            ) / (len(editors) - 1)
    total_weight = degrees.total()
    return internal_weight / total_weight - sum(
        (degree / total_weight) ** 2 for degree in degrees.values()
    )


def test_connected_components_handles_long_paths_stars_and_self_loops(spark):
    path = [(node, node + 1) for node in range(300)]
    star = [(leaf, 1000) for leaf in range(1001, 1200)]
    edges = path + star + [(2000, 2001), (2001, 2000), (2000, 2000), (5, 5)]
    components_df = connected_components(table(spark, edges, "src bigint, dst bigint"))
    assert group_by_label(to_tuples(components_df)) == merge_overlapping_groups(edges)


def test_coediting_components(spark, data):
    components = merge_overlapping_groups(
        users for (users,) in to_tuples(run_sql(EDITORS_BY_PAGE, data.folder))
    )
    expected = [
        (user, min(group), len(group)) for group in components for user in group
    ]
    assert to_multiset(coediting_components(spark, data.folder)) == to_multiset(
        expected
    )


def test_find_root_ancestors_in_deep_trees(spark):
    rng = random.Random(3)
    edges, expected = [], {}
    for key in "ab":
        for node in range(1, 200):
            parent = max(0, node - rng.randint(1, 2))
            distance = rng.randint(1, 5)
            root, depth = expected.get((key, parent), (parent, 0))
            if rng.random() < 0.99:
                edges.append((key, node, parent, distance))
                expected[key, node] = root, depth + distance
    edges_df = table(
        spark, edges, "key string, node bigint, ancestor bigint, distance bigint"
    )
    assert to_multiset(find_root_ancestors(edges_df, ["key"])) == to_multiset(
        [(*k, *v) for k, v in expected.items()]
    )


def test_mention_rank_matches_reference_pagerank(spark, data):
    adjacency = defaultdict(list)
    for source, target in to_tuples(run_sql(MENTIONS, data.folder)):
        if source != target:
            adjacency[source].append(target)
    nodes = set(adjacency).union(*adjacency.values())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = Counter()
        for node, score in scores.items():
            targets = adjacency.get(node, nodes)
            contributions.update(dict.fromkeys(targets, score / len(targets)))
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    ranked_rows = entity_mention_rank(spark, data.folder).collect()
    labels = dict(
        to_tuples(run_sql("SELECT qid, label FROM {{ entity_text }}", data.folder))
    )
    assert len(ranked_rows) == len(nodes)
    assert {row.qid: row.score for row in ranked_rows} == pytest.approx(
        scores, rel=1e-11
    )
    assert all(row.label == labels.get(row.qid) for row in ranked_rows)


def test_hub_page_does_not_merge_communities(spark):
    def make_edit(user, title):
        return {"type": "edit", "wiki": "a", "title": title, "user": user}

    teams = [[f"{team}{member}" for member in range(4)] for team in "xyz"]
    events = [make_edit("loner", "Own page")]
    for team in teams:
        events += [make_edit(user, "News") for user in team]
        events += [
            make_edit(user, "+".join(coeditors))
            for coeditors in combinations(team, 3)
            for user in coeditors
        ]
    communities_df = networks.editor_communities(history(spark, *events, *events, {}))
    assert to_multiset(
        communities_df.select("user", "community", "community_size")
    ) == to_multiset(
        [("loner", "loner", 1)]
        + [(user, team[0], 4) for team in teams for user in team]
    )


def test_sample_communities_have_high_modularity(spark, sample):
    pages = [users for (users,) in to_tuples(run_sql(EDITORS_BY_PAGE, sample.folder))]
    memberships = to_tuples(
        editor_communities(spark, sample.folder).select("user", "community")
    )
    assert sorted(user for user, _ in memberships) == sorted(set().union(*pages))
    assert modularity(pages, dict(memberships)) > 0.6

"""Allow or block URLs using host-suffix and path-prefix rules.

Testing each URL against each rule would require a cross join. Instead, each URL is expanded into
the few expressions a matching rule could equal, which are equi-joined to the rules on a four-byte
SHA-256 prefix. The rare matches are then verified against the full digest. URLs are truncated to
the longest rule host and path and deduplicated before the lookup, so host skew adds no cost.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.side_tables import materialize_for_join, exclude_ids
from changeflow.operators.joins import join_on_keys
from changeflow.sources.scratch import materialize, materialize_with_metric

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains, case-insensitively, if its path is a prefix of the URL's path. The longest rule
    takes precedence; ties are broken by the longer host, then by block over allow.

    If no rule matches, ``rule`` is null and the verdict is ``default``. This includes null URLs and
    those without ``://``, whose host and path are empty. A null rule path matches every path, and
    rules without a host or a valid verdict are ignored. Rules are deduplicated, but duplicate
    pages are preserved. URLs may have any length. Empty input returns no rows, and other columns
    are ignored.
    """
    valid_rules, (label_counts, path_lengths) = materialize_with_metric(
        _filter_valid_rules(rules),
        F.array(
            F.collect_set(F.size(F.split("host", r"\."))),
            F.collect_set(F.length("path")),
        ),
    )
    rule_index = materialize(_group_rules_by_prefix(valid_rules, prefix_bytes))

    host, path = (
        F.nvl(F.regexp_extract("url", _HOST_PATH_PATTERN, n), F.lit("")) for n in (1, 2)
    )
    lookup_keys = {
        "site": F.substring_index("host", ".", -max(label_counts, default=0)),
        "section": F.substring("path", 1, max(path_lengths, default=0)),
    }
    urls = pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))
    urls = urls.withColumns(lookup_keys)
    probes = (
        urls.select(*lookup_keys)
        .distinct()
        .withColumn(
            "expression", F.explode(_url_expressions(label_counts, path_lengths))
        )
        .withColumn("prefix", F.substring(_digest("expression"), 1, prefix_bytes))
    )
    matching_rules = F.filter(
        "candidates", lambda rule: rule["digest"] == _digest("expression")
    )
    best_matches = (
        probes.join(rule_index, "prefix")
        .groupBy(*lookup_keys)
        .agg(F.max(F.array_max(matching_rules)).alias("best"))
        .select(*lookup_keys, "best.rule", "best.verdict")
    )
    urls_with_rules = join_on_keys(
        urls, materialize_for_join(best_matches), list(lookup_keys), "left"
    )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return urls_with_rules.select("page_id", "host", "path", "rule", verdict)


def remove_blocked(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the pages whose ``page_id`` has no blocked URL, preserving all columns."""
    blocked = apply_url_rules(pages, rules, default).where(F.col("verdict") == BLOCK)
    return exclude_ids(pages, blocked, "page_id")


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        _lower_ascii(F.col("host")).alias("host"),
        F.nvl("path", F.lit("")).alias("path"),
        "verdict",
    )
    is_well_formed = F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(
        r"\A(/|\z)"
    )
    return normalized.where(is_well_formed & F.col("verdict").isin(ALLOW, BLOCK))


def _group_rules_by_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group rules by hash prefix into small sets of structs that compare by precedence."""
    rule = F.concat("host", "path")
    candidate = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        rule.alias("rule"),
        _digest(rule).alias("digest"),
    )
    prefix = F.substring(_digest(rule), 1, prefix_bytes).alias("prefix")
    return rules.groupBy(prefix).agg(F.collect_set(candidate).alias("candidates"))


def _url_expressions(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Combine each ``site`` suffix with each ``section`` prefix, at the lengths the rules use."""
    counts, lengths = (
        F.lit(sorted(sizes)).cast("array<int>")
        for sizes in (label_counts, path_lengths)
    )
    host_suffixes = F.transform(
        counts,
        lambda count: F.call_function(
            "substring_index", F.col("site"), F.lit("."), -count
        ),
    )
    path_prefixes = F.array_distinct(
        F.transform(lengths, lambda length: F.left("section", length))
    )
    return F.flatten(
        F.transform(
            F.array_distinct(host_suffixes),
            lambda host: F.transform(path_prefixes, lambda path: F.concat(host, path)),
        )
    )


def _digest(expression: Column | str) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

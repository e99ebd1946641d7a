"""Allow or block URLs using explicit rules, falling back to the labels of similar pages.

The paths of each host form a tree, which is collapsed level by level into *templates* such as ``/shop/*/{n}.html``:

- Digits and long identifiers are normalized to placeholders, and rare segments become wildcards.
- Sibling branches whose unwanted rates do not differ significantly from the others' are merged into ``*``.

A template is blocked if its unwanted rate, smoothed towards that of its host, reaches a threshold. All counts are
aggregates and all joins are skew-safe, so a single host can account for any fraction of the pages.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from medtally.llm.frames import Workspace, checkpoint_result, left_join_by_key
from medtally.operators.joins import skew_safe_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-)?[0-9A-Fa-f]{12,}+(?![0-9A-Za-z])"
_COUNT_COLUMNS = ("pages", "labelled", "unwanted")


class Rule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for building and blocking path templates.

    A segment needs ``min_pages`` to stay literal. Branches are compared if both sides have ``min_labels``, and are
    merged if within ``z_score`` standard errors. Levels deeper than ``max_depth`` become ``**``. ``smoothing`` is
    the prior's pseudocount, and a template is blocked if its smoothed unwanted rate is at least ``block_purity``.
    """

    min_pages: int = 5
    min_labels: int = 5
    z_score: float = 2.58
    max_depth: int = 6
    smoothing: float = 10.0
    block_purity: float = 0.6


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each ``url`` in ``pages``. The boolean ``unwanted`` column is null for unlabelled pages.

    Adds ``host``, ``path``, ``template``, its ``purity``, the matching ``rule`` and the ``verdict``. The longest
    matching rule applies, and ties go to the first. Null and malformed URLs get an empty host and path and are
    classified as one group. Duplicate rows are all counted. Without labels, only rules can block a URL.
    """
    parsed_pages = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    normalized_path = _normalize_path(col("path")).alias("shape")
    with Workspace(pages.sparkSession) as workspace:
        count_exprs = count("*"), count("unwanted"), count_if("unwanted")
        counts = (expr.alias(name) for expr, name in zip(count_exprs, _COUNT_COLUMNS))
        path_counts = workspace.save(
            parsed_pages.groupBy("host", normalized_path).agg(*counts)
        )
        scored = _with_smoothed_purity(
            _assign_path_templates(path_counts, settings, workspace), settings.smoothing
        )
        templates = checkpoint_result(
            scored.select(struct("host", "shape").alias("key"), "template", "purity")
        )
    scored_pages = left_join_by_key(
        parsed_pages, templates, struct("host", normalized_path)
    )
    template_verdict = when(col("purity") >= settings.block_purity, BLOCK).otherwise(
        ALLOW
    )
    name, rule_verdict = _match_rule(rules)
    return scored_pages.withColumns(
        {"rule": name, "verdict": coalesce(rule_verdict, template_verdict)}
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, group)


def _normalize_path(path: Column) -> Column:
    return regexp_replace(regexp_replace(path, _IDENTIFIER, "{id}"), "[0-9]+", "{n}")


def _match_rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Return the name and verdict of the longest matching rule, or nulls if no rule matches."""
    name = verdict = when(lit(False), lit(""))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        name = name.when(is_match, rule.host + rule.path)
        verdict = verdict.when(is_match, rule.verdict)
    return name, verdict


def _sum_counts(df: DataFrame, keys: list[str], prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _assign_path_templates(
    path_counts: DataFrame, settings: TreeSettings, workspace: Workspace
) -> DataFrame:
    """Add each normalized path's ``template``. Merged branches share a prefix, so their subtrees are pooled."""
    segments = split("shape", "/")
    depth = min(
        path_counts.agg(F.max(size(segments) - 1)).first()[0] or 0, settings.max_depth
    )
    df = path_counts.withColumn("template", lit(""))
    for level in range(1, depth + 1):
        df = df.withColumn("segment", get(segments, level))
        literal_branches = _find_literal_branches(
            df.filter(isnotnull("segment")), settings
        )
        template_segment = when(isnotnull("segment"), coalesce("name", lit("*")))
        df = skew_safe_join(
            df, literal_branches, ["host", "template", "segment"], "left"
        )
        df = workspace.save(
            df.withColumn(
                "template", concat_ws("/", "template", template_segment)
            ).drop("segment", "name")
        )
    return df.withColumn(
        "template", concat_ws("/", "template", when(size(segments) > depth + 1, "**"))
    )


def _find_literal_branches(df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the branches at one level that stay literal: frequent enough and not found similar to their siblings."""
    branches = _sum_counts(df, ["host", "template", "segment"])
    branches = skew_safe_join(
        branches,
        _sum_counts(branches, ["host", "template"], "all_"),
        ["host", "template"],
    )
    branch_labels = col("labelled")
    sibling_labels = col("all_labelled") - col("labelled")
    pooled_rate = try_divide("all_unwanted", "all_labelled")
    rate_diff = try_divide("unwanted", branch_labels) - try_divide(
        col("all_unwanted") - col("unwanted"), sibling_labels
    )
    variance = try_divide(pooled_rate * (1 - pooled_rate), branch_labels) + try_divide(
        pooled_rate * (1 - pooled_rate), sibling_labels
    )
    is_similar = (
        least(branch_labels, sibling_labels) >= max(settings.min_labels, 1)
    ) & (rate_diff * rate_diff <= settings.z_score**2 * variance)
    literal_branches = branches.filter(
        (col("pages") >= settings.min_pages) & ~is_similar
    )
    return literal_branches.select(
        "host", "template", "segment", col("segment").alias("name")
    )


def _with_smoothed_purity(path_counts: DataFrame, smoothing: float) -> DataFrame:
    """Add each template's unwanted rate, smoothed towards the host rate, itself smoothed towards the global rate."""

    def smooth_rate(prefix: str, prior: Column) -> Column:
        rate = try_divide(
            col(f"{prefix}unwanted") + smoothing * prior,
            col(f"{prefix}labelled") + smoothing,
        )
        return coalesce(rate, prior)

    global_rate = (
        path_counts.agg(try_divide(F.sum("unwanted"), F.sum("labelled"))).first()[0]
        or 0.0
    )
    templates = skew_safe_join(
        _sum_counts(path_counts, ["host", "template"]),
        _sum_counts(path_counts, ["host"], "host_"),
        ["host"],
    )
    purities = templates.select(
        "host",
        "template",
        smooth_rate("", smooth_rate("host_", lit(global_rate))).alias("purity"),
    )
    return skew_safe_join(path_counts, purities, ["host", "template"])

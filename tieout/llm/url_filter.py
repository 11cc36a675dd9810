"""Allow or block URLs by rule, falling back to boosted trees on lexical features.

This module uses only column expressions and aggregations; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.llm.boosting import BoostedTrees, BoostingSettings, fit_trees
from tieout.llm.expressions import ascii_lower, let

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Matches URLs on a lowercase host or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class SuffixStats:
    """Relative frequency and block rate of each frequent suffix, plus their overall block rate."""

    frequent: dict[str, tuple[float, float]]
    blocked_share: float


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the statistics used to compute their suffix features."""

    trees: BoostedTrees
    suffixes: SuffixStats


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``, replacing any columns with those names.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest
    matching rule applies, with ties broken by rule order. If no rule matches, ``rule`` and
    ``verdict`` are null.
    """
    host = _extract_host(F.col(url_col))
    path = _extract_url_part(F.col(url_col), _HOST_AND_PATH_PATTERN, 2)
    pages = pages.withColumns({"host": host, "path": path})
    dotted_host = F.concat(F.lit("."), "host")
    rule_conditions = [
        (
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            rule,
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    null_string = F.lit(None).cast("string")
    return pages.withColumns(
        {
            "rule": F.coalesce(
                *(F.when(cond, rule.name) for cond, rule in rule_conditions),
                null_string,
            ),
            "verdict": F.coalesce(
                *(F.when(cond, rule.verdict) for cond, rule in rule_conditions),
                null_string,
            ),
        }
    )


def fit_url_model(
    labelled: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    max_suffixes: int = 256,
    url_col: str = "url",
    verdict_col: str = "verdict",
) -> UrlModel:
    """Train on all rows whose ``verdict_col`` is ``allow`` or ``block``, including duplicates.

    Statistics are computed for the ``max_suffixes`` most frequent host suffixes (top-level domains).
    Any other suffix is treated as unseen and gets the overall block rate of the frequent suffixes.
    """
    valid_rows = labelled.filter(F.col(verdict_col).isin("allow", "block"))
    examples = valid_rows.select(
        F.col(url_col).alias("url"), (F.col(verdict_col) == "block").alias("blocked")
    )
    suffix_counts = (
        examples.groupBy(_extract_suffix(F.col("url")).alias("suffix"))
        .agg(F.count("*").alias("n"), F.count_if("blocked").alias("blocked"))
        .orderBy(F.desc("n"), "suffix")
        .take(max_suffixes)
    )
    total = sum(row.n for row in suffix_counts)
    prior = (sum(row.blocked for row in suffix_counts) + 1) / (total + 2)
    rates = {
        row.suffix: (row.n / total, (row.blocked + prior) / (row.n + 1))
        for row in suffix_counts
    }
    suffix_stats = SuffixStats(rates, prior)
    features = lexical_features(F.col("url"), suffix_stats).values()
    return UrlModel(
        fit_trees(examples, list(features), F.col("blocked"), settings), suffix_stats
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, url_col: str = "url"
) -> DataFrame:
    """Apply the rules, add the model's ``block_score``, and predict ``verdict`` for unmatched URLs.

    An unmatched URL is blocked if its score exceeds 0.5, so a model trained on no examples allows
    it. A null URL is scored as an empty string. Rows are processed independently, without a shuffle.
    """
    features = lexical_features(F.col(url_col), model.suffixes)
    feature_struct = F.struct(
        *(feature.alias(name) for name, feature in features.items())
    )
    score = let(
        feature_struct,
        lambda row: model.trees.probability([row[name] for name in features]),
    )
    scored_pages = apply_rules(pages.withColumn("block_score", score), rules, url_col)
    prediction = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored_pages.withColumn("verdict", F.coalesce("verdict", prediction))


def lexical_features(url: Column, suffix_stats: SuffixStats) -> dict[str, Column]:
    """Return a URL's lexical features as non-null numeric columns, keyed by name."""
    url = F.coalesce(url, F.lit(""))
    host = _extract_host(url)
    path = _extract_url_part(url, _HOST_AND_PATH_PATTERN, 2)
    query = _extract_url_part(url, r"^[^?#]*\?([^#]*)", 1)
    rates_by_suffix = F.map_from_arrays(
        F.lit(list(suffix_stats.frequent)).cast("array<string>"),
        F.lit(list(map(list, suffix_stats.frequent.values()))).cast(
            "array<array<double>>"
        ),
    )
    default_rates = F.lit([0.0, suffix_stats.blocked_share])
    suffix_rates = F.coalesce(
        F.try_element_at(rates_by_suffix, _extract_suffix(url)), default_rates
    )
    features = {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]"))
        / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "extension_length": F.length(_extract_url_part(path, r"\.([^./]+)\z", 1)),
        "suffix_blocked_share": suffix_rates[1],
        "suffix_share": suffix_rates[0],
        "suffix_length": F.length(_extract_suffix(url)),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _extract_url_part(url: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, group)


def _extract_host(url: Column) -> Column:
    return ascii_lower(_extract_url_part(url, _HOST_AND_PATH_PATTERN, 1))


def _extract_suffix(url: Column) -> Column:
    return F.substring_index(F.substring_index(_extract_host(url), ".", -1), ":", 1)


def _entropy(url: Column) -> Column:
    """Compute Shannon entropy in bits per character, using run lengths after sorting as counts."""
    sorted_chars = F.array_join(F.sort_array(F.split(url, "")), "")
    runs = F.regexp_extract_all(sorted_chars, F.lit(r"(?s)(.)\1*+"), 0)
    weighted_log_sum = F.aggregate(
        F.transform(runs, lambda run: F.length(run)),
        F.lit(0.0),
        lambda acc, count: acc + count * F.log2(count),
    )
    return F.when(
        url != "", F.log2(F.length(url)) - weighted_log_sum / F.length(url)
    ).otherwise(0.0)

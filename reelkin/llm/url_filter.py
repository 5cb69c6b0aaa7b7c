"""Allow or block URLs using a curated rule list, falling back to association rules mined from labelled URLs.

FP-growth finds token itemsets that are frequent among blocked URLs. Itemsets with enough support and confidence over
all labelled URLs become rules. An inverted index limits each URL to the rules indexed under one of its tokens.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.columns import extract_matches, null_to_empty
from reelkin.operators.skew import dimension_join, salted_join
from reelkin.session import get_shuffle_partitions
from reelkin.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class ListedRule(NamedTuple):
    """Curated rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningSettings:
    """Rule mining thresholds. A rule must match a ``min_support`` fraction of blocked URLs, and at least ``min_urls``.

    FP-growth enumerates every subset of a frequent itemset, which grows exponentially when many URLs share a long path.
    URLs with more than ``basket_tokens`` frequent tokens are therefore mined level-wise, one token at a time. The value
    of ``basket_tokens`` does not affect the resulting rules.
    """

    min_support: float = 0.01
    min_urls: int = 5
    min_confidence: float = 0.95
    basket_tokens: int = 10


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, including any user info or port; empty if the URL is null or has no ``://``."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct alphanumeric tokens, each prefixed with its URL component, e.g. ``host:casino``."""

    def tokenize_component(component: str, group: int) -> Column:
        tokens = extract_matches(
            F.lower(F.regexp_extract(null_to_empty(url), _URL_PATTERN, group)),
            r"[\p{L}\p{N}]+",
        )
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{component}:"), token)
        )

    return F.array_distinct(
        F.concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and the longest matching ``rule`` with its ``verdict``.

    ``rule`` and ``verdict`` are null if no rule matches. Ties on length go to the first rule in the list.
    """
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed = pages.select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    return parsed.withColumns(
        {"rule": longest_match["rule"], "verdict": longest_match["verdict"]}
    )


def mine_rules(
    labelled_urls: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine blocking rules from the ``url`` and ``blocked`` columns.

    Each rule has its ``needed`` tokens, ``support`` (the number of blocked URLs containing all of them), ``confidence``
    (the blocked fraction of the labelled URLs containing them) and ``token`` (its rarest token, used as the index key).
    A rule is pruned if a proper subset of its tokens is already a rule. Input rows are deduplicated, and rows with a
    null are dropped.
    """
    # Examples are small in bytes but each joins to many rules, so repartition explicitly to prevent coalescing.
    examples = (
        labelled_urls.select("url", "blocked")
        .dropna()
        .repartition(get_shuffle_partitions(labelled_urls.sparkSession), "url")
    )
    examples = examples.distinct().withColumn("tokens", tokenize_url(F.col("url")))
    examples, metrics = materialize_with_metrics(
        examples, blocked=F.count_if("blocked")
    )
    min_count = max(
        ceil(settings.min_support * (metrics["blocked"] or 0)), settings.min_urls, 1
    )
    is_confident = F.col("confidence") >= settings.min_confidence

    frequent_tokens = materialize(
        _compute_rule_stats(_explode_tokens(examples), "token").where(
            F.col("support") >= min_count
        )
    )
    singletons = frequent_tokens.withColumn("needed", F.array("token"))
    # Exclude tokens that are already rules on their own, since any larger rule containing them would be redundant.
    basket_items = dimension_join(
        _explode_tokens(examples.where("blocked")).drop("tokens"),
        frequent_tokens.where(~is_confident),
        ["token"],
    )
    baskets = (
        basket_items.groupBy("url")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .select("tokens")
    )
    is_wide = F.size("tokens") > settings.basket_tokens
    baskets, basket_counts = materialize_with_metrics(
        baskets, narrow=F.count_if(~is_wide), wide=F.count_if(is_wide)
    )
    candidate_dfs = [singletons.where(is_confident)]
    if basket_counts["narrow"] >= min_count:
        candidate_dfs.append(
            _mine_frequent_itemsets(
                baskets.where(~is_wide), (min_count - 0.5) / basket_counts["narrow"]
            )
        )
    if basket_counts["wide"]:
        candidate_dfs += _grow_rules(
            baskets.where(is_wide).distinct(),
            singletons.where(~is_confident),
            examples,
            min_count,
            is_confident,
        )
    candidates = reduce(DataFrame.union, (df.select("needed") for df in candidate_dfs))
    candidate_tokens = dimension_join(
        candidates.withColumn("token", F.explode("needed")), frequent_tokens, ["token"]
    )
    index = materialize(
        candidate_tokens.groupBy("needed").agg(
            F.min(F.struct("n_urls", "token"))["token"].alias("token")
        )
    )

    rules = materialize(
        _compute_rule_stats(_match_rules(examples, index), "token", "needed")
        .where(is_confident)
        .drop("n_urls")
    )
    redundant = _match_rules(
        rules.select(F.col("needed").alias("tokens")), rules
    ).where("needed <> tokens")
    return materialize(
        rules.join(
            redundant.select(F.col("tokens").alias("needed")), "needed", "left_anti"
        )
    )


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the listed ``rule`` and a ``verdict`` per ``page_id`` and ``url`` row.

    If no listed rule matches, a URL is blocked when a mined rule matches and allowed otherwise. Null and malformed URLs
    are allowed. ``mined_rule`` is the match with the highest confidence, with ties broken by highest support and then
    by the tokens that sort last. Null and duplicate ids are passed through.
    """
    with_listed_rules = apply_listed_rules(pages, listed_rules)
    unmatched_urls = (
        with_listed_rules.where("rule IS NULL")
        .select("url")
        .withColumn("tokens", tokenize_url(F.col("url")))
    )
    best_rule = F.max(
        F.struct(
            "confidence", "support", F.array_join("needed", " ").alias("mined_rule")
        )
    )
    blocked_urls = (
        _match_rules(unmatched_urls, mined_rules)
        .groupBy("url")
        .agg(best_rule.alias("best"))
    )
    verdict = F.coalesce("verdict", F.when(F.isnull("best"), ALLOW).otherwise(BLOCK))
    return salted_join(with_listed_rules, blocked_urls, ["url"], "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "best.mined_rule",
        "best.confidence",
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    fp_growth = FPGrowth(
        itemsCol="tokens",
        minSupport=min_support,
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    return materialize(
        fp_growth.fit(baskets).freqItemsets.select(
            F.sort_array("items").alias("needed")
        )
    )


def _grow_rules(
    baskets: DataFrame,
    frontier: DataFrame,
    examples: DataFrame,
    min_count: int,
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Mine the rules matching any basket level-wise (Apriori-style), yielding one DataFrame per rule length.

    ``frontier`` starts as the frequent tokens that are not rules on their own. Each token of a minimal rule must
    exclude some example that the other tokens match, or those tokens would already form a rule. The same holds for
    every subset of the rule, so itemsets whose tokens always co-occur are never extended.
    """
    while True:
        extensions = _match_rules(baskets, frontier).select(
            "needed", F.explode("tokens").alias("next")
        )
        extensions = (
            extensions.where("next > array_max(needed)")
            .selectExpr("array_append(needed, next) AS grown")
            .distinct()
        )
        subsets = extensions.selectExpr(
            "grown",
            "explode(transform(grown, own -> array_remove(grown, own))) AS needed",
        )
        index = dimension_join(subsets, frontier, ["needed"]).groupBy("grown")
        index = index.agg(
            F.min(F.struct("n_urls", "token")).alias("rarest"),
            F.count("*").alias("n_parts"),
        )
        index = index.where("n_parts = size(grown)").selectExpr(
            "grown needed", "rarest.token", "rarest.n_urls fewest"
        )
        stats = _compute_rule_stats(
            _match_rules(examples, materialize(index)), "token", "needed", "fewest"
        )
        candidates = stats.where(
            (F.col("support") >= min_count) & (F.col("n_urls") < F.col("fewest"))
        ).drop("fewest")
        candidates, metrics = materialize_with_metrics(
            candidates, stems=F.count_if(~is_confident)
        )
        yield candidates.where(is_confident)
        if not metrics["stems"]:
            return
        frontier = candidates.where(~is_confident)


def _compute_rule_stats(examples: DataFrame, *keys: str) -> DataFrame:
    return examples.groupBy(*keys).agg(
        F.count("*").alias("n_urls"),
        F.count_if("blocked").alias("support"),
        F.avg(F.col("blocked").cast("int")).alias("confidence"),
    )


def _explode_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("token", F.explode("tokens"))


def _match_rules(df: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``needed`` tokens are a subset of its ``tokens``, using the inverted index."""
    return dimension_join(_explode_tokens(df), index, ["token"]).where(
        F.size(F.array_except("needed", "tokens")) == 0
    )

"""URL filtering with a curated list, falling back to association rules mined from labelled URLs."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from tidemill.functions.binding import evaluate_once
from tidemill.operators.joins import is_small, lookup_join, with_group_totals
from tidemill.workspace import spooled

# FP-growth enumerates every subset of a frequent basket, so larger baskets are split into overlapping ones of this size.
MAX_BASKET_TOKENS = 9

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


class ListEntry(NamedTuple):
    """A curated rule that matches a host and all its subdomains, for paths starting with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningConfig:
    """Rule thresholds: ``min_support`` is a fraction of blocked examples, and ``min_confidence`` a minimum precision."""

    min_support: float = 0.005
    min_confidence: float = 0.9
    rule_tokens: int = 3


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return tokens for the host, its top-level domain, and the words in its name, path and query, excluding numbers."""
    hostname = host(url)
    tokens_by_prefix = {
        "site": regexp_extract_all(hostname, lit(".+"), 0),
        "tld": _extract_words(substring_index(hostname, ".", -1)),
        "name": _extract_words(regexp_replace(hostname, r"\.[^.]*+\z", "")),
        "path": _extract_words(path(url)),
        "query": _extract_words(_extract_url_part(url, 3)),
    }
    return array_distinct(
        concat(
            *[
                _prefix_tokens(prefix, tokens)
                for prefix, tokens in tokens_by_prefix.items()
            ]
        )
    )


def match_list_entry(url: Column, entries: Sequence[ListEntry]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching entry, or null. Ties go to the first entry."""
    dotted_host = concat(lit("."), host(url))
    url_path = path(url)
    cases = []
    for entry in sorted(entries, key=lambda entry: -len(entry.host + entry.path)):
        result = struct(
            lit(entry.host + entry.path).alias("rule"),
            lit(entry.verdict).alias("verdict"),
        )
        cases.append(
            when(
                dotted_host.endswith(f".{entry.host}")
                & url_path.startswith(entry.path),
                result,
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def mine_rules(labelled: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine the token combinations that predict ``blocked`` from ``url``, with their ``support`` and ``confidence``.

    URLs are deduplicated and count as blocked if any of their labels is true; null labels are ignored. Confidence
    is smoothed with two extra unblocked matches, so that a handful of examples cannot produce a rule.
    Supersets of a shorter rule are pruned.
    """
    examples = (
        labelled.dropna(subset=["url", "blocked"])
        .groupBy("url")
        .agg(bool_or("blocked").alias("blocked"))
    )
    examples = spooled(examples.withColumn("tokens", tokenize_url(col("url"))))
    min_count = max(
        math.ceil(config.min_support * examples.filter("blocked").count()), 1
    )
    baskets = spooled(_build_baskets(examples, min_count, config))
    min_basket_support = (min_count - 0.5) / max(baskets.count(), min_count)
    frequent_itemsets = (
        FPGrowth(itemsCol="basket", minSupport=min_basket_support)
        .fit(baskets)
        .freqItemsets
    )
    # FP-growth puts the rarest token of an itemset first, making it the most selective index key.
    combinations = spooled(
        frequent_itemsets.filter(size("items") <= config.rule_tokens).selectExpr(
            "items AS combination"
        )
    )

    rule_stats = _matches(examples, combinations).groupBy("combination")
    rule_stats = rule_stats.agg(
        *[metric.alias(name) for name, metric in _measures().items()]
    )
    rules = spooled(
        rule_stats.filter(
            (col("support") >= min_count) & (col("confidence") >= config.min_confidence)
        )
    )
    redundant_rules = _matches(rules.selectExpr("combination AS tokens"), rules).filter(
        "size(combination) < size(tokens)"
    )
    return spooled(
        rules.join(
            redundant_rules.selectExpr("tokens AS combination"),
            "combination",
            "left_anti",
        )
    )


def classify_urls(
    pages: DataFrame, entries: Sequence[ListEntry], rules: DataFrame
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, list ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    The curated list takes precedence. Other URLs are blocked if they contain all tokens of a mined rule. The
    highest-confidence rule is reported, with ties going to the last by name. Null or malformed URLs have no tokens
    and are allowed. Long URLs, duplicate rows and null ids are classified normally, other columns are ignored,
    and empty input produces empty output.
    """
    url = col("url")
    page_key = struct("page_id", xxhash64("url").alias("url_hash")).alias("page")
    keyed = pages.select(page_key, "url")
    rule_summary = struct(
        "confidence", array_join(array_sort("combination"), " & ").alias("mined_rule")
    )
    matched = _matches(
        keyed.select("page", evaluate_once(tokenize_url(url)).alias("tokens")), rules
    )
    joined = keyed.join(
        matched.groupBy("page").agg(F.max(rule_summary).alias("mined")), "page", "left"
    )
    return joined.withColumn("listed", match_list_entry(url, entries)).select(
        "page.page_id",
        host(url).alias("host"),
        path(url).alias("path"),
        "listed.rule",
        expr(
            "coalesce(listed.verdict, if(mined IS NULL, 'allow', 'block')) AS verdict"
        ),
        "mined.mined_rule",
        "mined.confidence",
    )


def _measures() -> dict[str, Column]:
    return {
        "support": count_if("blocked"),
        "confidence": count_if("blocked") / (count("*") + 2),
    }


def _build_baskets(
    examples: DataFrame, min_count: int, config: MiningConfig
) -> DataFrame:
    """Build baskets that together cover every candidate token combination of each blocked example.

    A token that is a rule by itself gets a single-item basket. The rest are split into groups, and each combination
    of ``rule_tokens`` groups forms a basket. This can overcount a token combination, but never misses one.
    """
    example_tokens = examples.select(
        xxhash64("url").alias("example"), "blocked", explode("tokens").alias("token")
    )
    example_tokens = with_group_totals(
        example_tokens, ["token"], "example", **_measures()
    )
    example_tokens = spooled(
        example_tokens.filter(f"blocked AND support >= {min_count}")
    )
    is_rule = col("confidence") >= config.min_confidence
    remaining_tokens = (
        example_tokens.filter(~is_rule)
        .groupBy("example")
        .agg(sort_array(collect_set("token")).alias("tokens"))
    )

    group_size = max(MAX_BASKET_TOKENS // config.rule_tokens, 1)
    num_groups_sql = (
        f"greatest(int(ceil(size(tokens) / {group_size})), {config.rule_tokens})"
    )
    baskets = remaining_tokens.selectExpr(
        "tokens", "slice(tokens, 1, 0) AS basket", "-1 AS part"
    )
    for groups_remaining in range(config.rule_tokens, 0, -1):
        baskets = baskets.withColumn(
            "part",
            expr(f"explode(sequence(part + 1, {num_groups_sql} - {groups_remaining}))"),
        )
        baskets = baskets.withColumn(
            "basket",
            expr(
                f"concat(basket, slice(tokens, part * {group_size} + 1, {group_size}))"
            ),
        )
    return baskets.select("basket").union(
        example_tokens.filter(is_rule).select(array("token"))
    )


def _matches(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to the rules whose ``combination`` is a subset of their ``tokens``, using an inverted index."""
    index = rules.withColumn("token", col("combination")[0])
    probes = df.withColumn("token", explode("tokens"))
    candidates = (
        probes.join(broadcast(index), "token")
        if is_small(index)
        else lookup_join(probes, index, ["token"], "inner")
    )
    return candidates.filter(size(array_except("combination", "tokens")) == 0).drop(
        "token"
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _extract_words(value: Column) -> Column:
    return regexp_extract_all(lower(value), lit(r"\p{L}+"), 0)


def _prefix_tokens(prefix: str, tokens: Column) -> Column:
    return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

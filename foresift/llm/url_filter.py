"""Classify URLs with explicit rules, falling back to association rules mined from labels. Uses no Python UDFs."""

from __future__ import annotations

import logging
import math
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    array_size,
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from foresift.operators.joins import join_lookup
from foresift.sources.storage import materialize, get_shuffle_partitions

log = logging.getLogger(__name__)

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULES_TYPE = "array<array<string>>"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _URL_PARTS, group_index
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if missing."""
    return translate(_extract_url_part(url, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Split a URL into distinct lowercase alphabetic tokens, prefixed by component: ``host:shop``, ``path:de``."""

    def tokenize(prefix: str, group_index: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def mine_url_rules(
    labelled_df: DataFrame,
    *,
    min_support: float = 0.001,
    min_pages: int = 10,
    min_confidence: float = 0.7,
    min_z: float = 3.0,
    wide_basket: int = 24,
) -> DataFrame:
    """Mine association rules (token set -> block or allow) from all ``(url, blocked)`` rows with FP-growth.

    A rule must correctly classify at least a ``min_support`` fraction of all rows, at least ``min_pages`` rows, and
    at least a ``min_confidence`` fraction of the rows it matches. It is pruned unless its confidence exceeds that of
    every parent rule (one token fewer) by ``min_z`` standard errors.

    Neither rule length nor tokens per URL are capped. Tokens that always co-occur, such as those of a site template,
    are mined as a single item and expanded afterwards. FP-growth enumerates every subset of a frequent itemset, so it
    may never finish if enough URLs still have more than ``wide_basket`` items. In that case, level-wise mining is
    used instead and produces the same rules.

    Returns ``tokens``, ``verdict``, ``confidence``, ``support`` and ``index_token`` (the rarest of ``tokens``).
    Rows with a null label are ignored, duplicate rows are counted separately, and empty input yields no rules.
    """
    blocked = col("blocked").cast("boolean")
    verdict = when(blocked, BLOCK).when(~blocked, ALLOW)
    row_id = monotonically_increasing_id()
    rows = labelled_df.select(url_tokens(col("url")), verdict, row_id).toDF(
        "present", "verdict", "serial"
    )
    rows = materialize(rows).filter("verdict IS NOT NULL")
    num_rows = rows.count() or 1
    occurrences = rows.select("serial", "verdict", explode("present").alias("item"))
    min_count = max(math.ceil(min_support * num_rows), min_pages, 1)

    items = materialize(_merge_cooccurring_tokens(occurrences, min_count))
    by_url = join_lookup(occurrences, items.select("item", "uses"), "item").groupBy(
        "serial", "verdict"
    )
    baskets = materialize(
        by_url.agg(
            sort_array(collect_list(struct("uses", "item")))["item"].alias("items")
        )
    )
    num_baskets, num_wide = baskets.agg(
        count("*"), count_if(size("items") > wide_basket)
    ).first()
    if num_wide < min_count:
        patterns = _mine_with_fp_growth(baskets, num_baskets, min_count)
    else:
        log.warning(
            "%d URLs have over %d frequent items, which is too many for FP-growth",
            num_wide,
            wide_basket,
        )
        patterns = _mine_levelwise(baskets, min_count)
    rules = _expand_patterns_to_rules(
        _filter_significant_patterns(materialize(patterns), min_confidence, min_z),
        items,
    )
    metrics = {
        "confidence": col("right") / col("pages"),
        "support": col("right") / num_rows,
    }
    return rules.withColumns(metrics).drop("right", "pages")


def _merge_cooccurring_tokens(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Group frequent ``tokens`` that occur in exactly the same URLs, using each group's smallest as its ``item``."""
    fingerprint = struct(
        *(bit_xor(xxhash64("serial", lit(salt))) for salt in (1, 2))
    ).alias("audience")
    frequent = (
        occurrences.groupBy("item")
        .agg(count("*").alias("uses"), fingerprint)
        .filter(col("uses") >= min_count)
    )
    groups = frequent.groupBy("uses", "audience")
    return groups.agg(
        F.min("item").alias("item"), collect_list("item").alias("tokens")
    ).drop("audience")


def _mine_with_fp_growth(
    baskets: DataFrame, num_baskets: int, min_count: int
) -> DataFrame:
    """Return each sorted itemset (``pattern``) and ``verdict`` that co-occur in at least ``min_count`` baskets.

    ``pages`` counts the baskets that contain the pattern, and ``right`` counts those that also have the verdict.
    """
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(num_baskets, min_count),
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    frequent = fp_growth.fit(
        baskets.select(array_append("items", col("verdict")).alias("items"))
    ).freqItemsets
    verdicts = lit([ALLOW, BLOCK])
    columns = (
        array_sort(array_except("items", verdicts)),
        get(array_intersect("items", verdicts), 0),
        "freq",
    )
    itemsets = materialize(
        frequent.select(*columns).toDF("pattern", "verdict", "right")
    )
    pattern_counts = itemsets.filter("verdict IS NULL").selectExpr(
        "pattern", "right AS pages"
    )
    return itemsets.filter("verdict IS NOT NULL").join(pattern_counts, "pattern")


def _mine_levelwise(baskets: DataFrame, min_count: int) -> DataFrame:
    """Mine, level by level, the rows of ``_mine_with_fp_growth`` in which every item eliminates a false positive.

    An item that eliminates none is redundant: dropping it cannot lower the confidence of the pattern or any superset.
    """
    suffixes = baskets.groupBy(
        F.slice("items", 1, 0).alias("pattern"), "items", "verdict"
    ).agg(count("*").alias("n"))
    levels = []
    while not levels or not levels[-1].isEmpty():
        candidates = suffixes.select("*", posexplode("items"))
        candidates = candidates.withColumn(
            "pattern", array_sort(array_append("pattern", col("col")))
        )
        counts = candidates.groupBy("pattern", "verdict").agg(F.sum("n").alias("right"))
        counts = counts.withColumn(
            "pages", F.sum("right").over(Window.partitionBy("pattern"))
        )
        level = counts.filter(col("right") >= min_count)
        if levels:
            level = _prune_against_parents(
                level, levels[-1], expr("pages - right < all_pages - all_right")
            )
        levels.append(materialize(level))
        frontier = join_lookup(
            candidates,
            levels[-1].filter("right < pages").select("pattern"),
            "pattern",
            "left_semi",
        )
        suffix = F.slice("items", col("pos") + 2, size("items")).alias("items")
        suffixes = materialize(
            frontier.groupBy("pattern", suffix, "verdict").agg(F.sum("n").alias("n"))
        )
    return reduce(DataFrame.unionByName, levels)


def _prune_against_parents(
    patterns: DataFrame, parent_patterns: DataFrame, condition: Column
) -> DataFrame:
    """Keep the patterns that satisfy ``condition`` against every parent (the same pattern with one item removed).

    ``condition`` can reference the parent's counts as ``all_right`` and ``all_pages``.
    """
    parents = parent_patterns.selectExpr(
        "pattern AS parent", "verdict", "right AS all_right", "pages AS all_pages"
    )
    subsets = transform("pattern", lambda item: array_remove("pattern", item))
    passing = (
        patterns.withColumn("parent", explode(subsets))
        .join(parents, ["parent", "verdict"])
        .filter(condition)
    )
    return (
        passing.groupBy(*patterns.columns)
        .count()
        .filter("count = size(pattern)")
        .drop("count")
    )


def _filter_significant_patterns(
    patterns: DataFrame, min_confidence: float, min_z: float
) -> DataFrame:
    """Keep the patterns that meet ``min_confidence`` and significantly improve on every parent.

    The z-test compares a pattern's confidence with that of an equally sized random sample of the parent's pages.
    """
    confident = patterns.filter(col("right") / col("pages") >= min_confidence)
    rate = expr("all_right / all_pages")
    std_error = sqrt(rate * (1 - rate) * expr("1 / pages - 1 / all_pages"))
    significant = _prune_against_parents(
        confident, patterns, expr("right / pages") - rate > min_z * std_error
    )
    return confident.filter("size(pattern) = 1").unionByName(significant)


def _expand_patterns_to_rules(patterns: DataFrame, items: DataFrame) -> DataFrame:
    """Expand each pattern into rules by taking the Cartesian product of its items' tokens."""
    grouped = join_lookup(
        patterns.withColumn("item", explode("pattern")), items, "item"
    ).groupBy(*patterns.columns)
    choices = grouped.agg(
        sort_array(collect_list(struct("uses", "item", "tokens")))["tokens"].alias(
            "choices"
        )
    )

    def extend_rules(rules: Column, tokens: Column) -> Column:
        return flatten(
            transform(
                rules, lambda rule: transform(tokens, lambda x: array_append(rule, x))
            )
        )

    rules = choices.withColumn(
        "rule", explode(aggregate("choices", lit([[]]).cast(_RULES_TYPE), extend_rules))
    )
    return rules.selectExpr(
        "array_sort(rule) AS tokens",
        "verdict",
        "rule[0] AS index_token",
        "right",
        "pages",
    )


def filter_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    *,
    default: str = ALLOW,
) -> DataFrame:
    """Assign a verdict to each ``(page_id, url)`` row.

    ``listed_rules`` holds ``(host, path, verdict)`` rules. Each matches its host and all subdomains when its path is
    a prefix of the URL's path, and the longest match takes precedence. If none matches, the verdict comes from the
    match in ``mined_rules`` with the highest confidence, then support, and otherwise from ``default``. Ties resolve
    to block. Both rule sets use an inverted index, so a URL is only compared with rules keyed by one of its host
    suffixes or tokens.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the matching listed rule, or null), ``verdict``,
    ``mined_rule``, ``mined_verdict``, ``confidence`` and ``url``.

    A URL that is null or has no ``://`` has an empty host and path, and gets ``default``. Every row is classified on
    its full URL, including duplicates and rows with a null id. Other columns are ignored, and empty input yields an
    empty result.
    """
    url = col("url")
    urls = materialize(
        pages.select(
            "page_id", url.cast("string"), monotonically_increasing_id().alias("serial")
        )
    )
    url_parts = {"host": url_host(url), "path": url_path(url)}
    # Aggregate only the matching rules, keyed by a unique row id, so the pages themselves are shuffled just once.
    joined = urls.repartition(get_shuffle_partitions(pages.sparkSession), "serial")
    for matches in (
        _match_listed_rules(urls.withColumns(url_parts), listed_rules),
        _match_mined_rules(urls, materialize(mined_rules)),
    ):
        joined = joined.join(matches.hint("merge"), "serial", "left")
    return joined.withColumns(url_parts).select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        coalesce("listed.verdict", "mined.verdict", lit(default)).alias("verdict"),
        array_join("mined.tokens", " & ").alias("mined_rule"),
        col("mined.verdict").alias("mined_verdict"),
        "mined.confidence",
        "url",
    )


def _match_listed_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    site = translate("host", _UPPER, _LOWER)
    prefix = coalesce("path", lit(""))
    index = materialize(
        rules.select(site.alias("site"), prefix.alias("prefix"), "verdict")
    )
    max_labels = index.agg(F.max(array_size(split("site", r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    candidates = join_lookup(
        urls.select("serial", "path", explode(suffixes).alias("site")), index, "site"
    )
    rule = concat("site", "prefix")
    priority = struct(length(rule).alias("length"), "verdict", rule.alias("rule"))
    return (
        candidates.filter(startswith("path", "prefix"))
        .groupBy("serial")
        .agg(F.max(priority).alias("listed"))
    )


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    tokens = urls.select("serial", url_tokens(col("url")).alias("present"))
    candidates = join_lookup(
        tokens.withColumn("index_token", explode_outer("present")), rules, "index_token"
    )
    priority = struct("confidence", "support", "verdict", "tokens")
    return (
        candidates.filter("size(array_except(tokens, present)) = 0")
        .groupBy("serial")
        .agg(F.max(priority).alias("mined"))
    )

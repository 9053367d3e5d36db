"""Tests for URL filtering and rule mining. All URLs are synthetic test data."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from foresift.llm import jobs
from foresift.llm.sql import LISTED_URL_VERDICTS_SQL
from foresift.llm.url_filter import filter_urls, mine_url_rules
from foresift.sources.storage import materialize, create_small_dataframe
from tests.llm.corpora import run_sql, add_conflicting_columns
from tests.support import assert_tables_equal, collect_sorted_rows, stored, write_tables

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
PAGES_SCHEMA = "page_id bigint, url string"
URL_LIST_SCHEMA = "host string, path string, verdict string"


def shop(number):
    """Generate a seeded (url, blocked, tokens) sample. Only URLs under cheap.test/pills are blocked."""
    rng = Random(number)
    site = rng.choice(["cheap", "clinic", "news"])
    topic = rng.choice(["pills", "flights", "sport"])
    tokens = sorted([f"host:{site}", "host:test", f"path:{topic}"])
    return (
        f"https://{site}.test/{topic}/{number}",
        (site, topic) == ("cheap", "pills"),
        tokens,
    )


@pytest.fixture(scope="module")
def mined(spark):
    rows = [
        *(shop(page_id)[:2] for page_id in range(600)),
        (None, True),
        ("https://cheap.test/sport", None),
    ]
    return materialize(
        mine_url_rules(
            add_conflicting_columns(
                create_small_dataframe(spark, rows, LABELLED_URLS_SCHEMA)
            )
        )
    )


def brute_force_rules(basket_counts):
    """Mine (tokens, verdict, confidence, support count) rules by enumerating every itemset.

    ``basket_counts`` maps (sorted tokens, blocked) to a row count. Assumes fewer than 10,000 rows.
    """
    itemset_counts = Counter()
    verdict_counts = Counter()
    for (tokens, blocked), count in basket_counts.items():
        for subset in (
            subset
            for size in range(len(tokens))
            for subset in combinations(tokens, size + 1)
        ):
            itemset_counts[subset] += count
            verdict_counts[subset, "block" if blocked else "allow"] += count

    def is_significant_improvement(tokens, parent, verdict):
        sample_size = itemset_counts[tokens]
        population_size = itemset_counts[parent]
        rate = verdict_counts[parent, verdict] / itemset_counts[parent]
        variance = sample_size * rate * (1 - rate) * (1 - sample_size / population_size)
        return (
            verdict_counts[tokens, verdict] - sample_size * rate
            > 3 * variance**0.5 + 1e-9
        )

    return sorted(
        (list(tokens), verdict, count / itemset_counts[tokens], count)
        for (tokens, verdict), count in list(verdict_counts.items())
        if count >= max(10, 0.7 * itemset_counts[tokens] - 1e-9)
        and all(
            is_significant_improvement(tokens, parent, verdict)
            for parent in combinations(tokens, len(tokens) - 1)
            if parent
        )
    )


def test_mined_rules_match_brute_force(mined):
    expected = brute_force_rules(
        Counter(
            (tuple(tokens), blocked) for _, blocked, tokens in map(shop, range(600))
        )
    )
    assert collect_sorted_rows(mined.select("tokens", "verdict", "confidence")) == [
        rule[:3] for rule in expected
    ]
    assert collect_sorted_rows(mined.where("verdict = 'block'").select("tokens")) == [
        (["host:cheap", "path:pills"],)
    ]


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_mined_rules_classify_unseen_urls_unless_overridden_by_url_list(spark, mined):
    rows = [(page_id, *shop(page_id)[:2]) for page_id in range(1000, 1200)]
    rows += [
        (1, "http://WWW.Cheap.test/pills/ok", False),
        (2, "http://a.news.test/bad", True),
    ]
    rows += [(3, "cheap.test/pills", False)]
    rows += [
        (None, None, False),
        (None, "http://cheap.x/pills", True),
        *[(4, "http://cheap.x/pills", True)] * 2,
    ]
    url_list_df = create_small_dataframe(
        spark,
        [("cheap.test", "/pills/ok", "allow"), ("news.test", "/bad", "block")],
        URL_LIST_SCHEMA,
    )
    pages_df = add_conflicting_columns(
        create_small_dataframe(spark, [row[:2] for row in rows], PAGES_SCHEMA)
    )
    verdicts_df = filter_urls(pages_df, url_list_df, mined).select(
        "page_id", "url", col("verdict") == "block"
    )
    assert Counter(map(tuple, verdicts_df.collect())) == Counter(rows)


def test_mines_duplicated_long_url_without_enumerating_all_subsets(spark):
    long_url = "http://spam.test/" + "/".join(
        a + b for a, b in combinations("abcdefghijkl", 2)
    )
    rows = [(long_url, True)] * 50 + [("http://fine.test/", False)] * 100
    rules_df = mine_url_rules(create_small_dataframe(spark, rows, LABELLED_URLS_SCHEMA))
    pages_df = create_small_dataframe(
        spark, [(1, long_url), (2, rows[-1][0])], PAGES_SCHEMA
    )
    verdicts_df = filter_urls(
        pages_df, create_small_dataframe(spark, [], URL_LIST_SCHEMA), rules_df
    )
    assert collect_sorted_rows(verdicts_df.select("page_id", "verdict")) == [
        (1, "block"),
        (2, "allow"),
    ]


def make_url(host, segments):
    return f"https://{host}/{'/'.join(segments)}"


def mine_and_compare_with_brute_force(spark, page_counts, **options):
    """Mine URL rules, assert that they match the brute-force result, and return them.

    ``page_counts`` maps (host, path segments, blocked) to a row count.
    """
    basket_counts = {
        (
            tuple(
                sorted([f"host:{host}", *(f"path:{segment}" for segment in segments)])
            ),
            blocked,
        ): count
        for (host, segments, blocked), count in page_counts.items()
    }
    expected = [
        (*rule, support_count / page_counts.total())
        for *rule, support_count in brute_force_rules(basket_counts)
    ]
    rows = [
        (make_url(host, segments), blocked)
        for host, segments, blocked in page_counts.elements()
    ]
    rules_df = materialize(
        mine_url_rules(
            create_small_dataframe(spark, rows, LABELLED_URLS_SCHEMA), **options
        )
    )
    assert sorted(
        map(
            tuple,
            rules_df.select("tokens", "verdict", "confidence", "support").collect(),
        )
    ) == sorted(expected)
    return rules_df


def collect_verdicts(spark, rules_df, *urls):
    verdicts_df = filter_urls(
        create_small_dataframe(spark, enumerate(urls), PAGES_SCHEMA),
        create_small_dataframe(spark, [], URL_LIST_SCHEMA),
        rules_df,
    )
    return [
        verdict
        for _, verdict in collect_sorted_rows(verdicts_df.select("page_id", "verdict"))
    ]


def test_rare_token_overrides_template_tokens_on_frequent_host(spark):
    template = tuple("abcdefghijkl")
    page_counts = Counter(
        {("hot", template, False): 1000, ("hot", (*template, "bets"), True): 12}
    )
    page_counts.update(
        {
            ("other", (), False): 1550,
            ("other", (), True): 440,
            ("other", ("bets",), False): 12,
        }
    )
    rules_df = mine_and_compare_with_brute_force(spark, page_counts)
    assert collect_verdicts(
        spark, rules_df, make_url("hot", (*template, "bets")), make_url("hot", template)
    ) == ["block", "allow"]


@pytest.mark.parametrize("wide_basket", [24, 2], ids=["fp-growth", "level-by-level"])
def test_finds_five_token_rule_when_shorter_rules_have_low_confidence(
    spark, caplog, wide_basket
):
    segments, rng = tuple("abcde"), Random(0)
    page_counts = Counter({("site", segments, True): 15})
    for subset in (
        subset for size in range(5) for subset in combinations(segments, size)
    ):
        page_counts.update(
            {("site", subset, False): 20, ("site", subset, True): rng.randrange(3)}
        )
    rules_df = mine_and_compare_with_brute_force(
        spark, page_counts, wide_basket=wide_basket
    )
    assert ("too many for FP-growth" in caplog.text) == (wide_basket == 2)
    assert collect_verdicts(
        spark, rules_df, make_url("site", segments), make_url("site", segments[1:])
    ) == ["block", "allow"]


def test_random_labels_yield_at_most_one_rule(spark):
    rng = Random(0)
    paths = (
        [segment for segment in "abcdefghijkl" if rng.random() < 0.5]
        for _ in range(5000)
    )
    rows = [(make_url("site", segments), rng.random() < 0.5) for segments in paths]
    assert (
        mine_url_rules(
            create_small_dataframe(spark, rows, LABELLED_URLS_SCHEMA)
        ).count()
        <= 1
    )


def test_block_takes_precedence_on_ties(spark):
    rules = [
        ([token], verdict, token, 0.9, 0.1)
        for token, verdict in (("path:a", "block"), ("path:b", "allow"))
    ]
    schema = "tokens array<string>, verdict string, index_token string, confidence double, support double"
    url_list_df = create_small_dataframe(
        spark, [("x.test", "/", "allow"), ("test", "/ab", "block")], URL_LIST_SCHEMA
    )
    pages_df = create_small_dataframe(
        spark,
        enumerate(["http://site/b/a", "http://x.test/ab", "http://site/b"]),
        PAGES_SCHEMA,
    )
    verdicts_df = filter_urls(
        pages_df, url_list_df, create_small_dataframe(spark, rules, schema)
    )
    assert collect_sorted_rows(verdicts_df.select("page_id", "verdict")) == [
        (0, "block"),
        (1, "block"),
        (2, "allow"),
    ]


def test_job_applies_mined_rules_to_unlabelled_pages(spark, tmp_path):
    urls, blocked, _ = zip(*map(shop, range(900)))
    labels = pa.table(
        {
            "doc_id": range(600),
            "quality": [int(not is_spam) for is_spam in blocked[:600]],
            "toxic": [0] * 600,
        }
    )
    data_dir = write_tables(
        tmp_path, pages=pa.table({"page_id": range(900), "url": urls}), labels=labels
    )
    blocked_df = (
        jobs.url_filter(spark, data_dir)
        .where("verdict = 'block'")
        .select("page_id", "mined_rule")
    )
    assert collect_sorted_rows(blocked_df) == [
        (page_id, "host:cheap & path:pills")
        for page_id in range(900)
        if blocked[page_id]
    ]


def test_empty_tables(spark):
    rules_df = mine_url_rules(create_small_dataframe(spark, [], LABELLED_URLS_SCHEMA))
    assert rules_df.isEmpty()
    assert filter_urls(
        create_small_dataframe(spark, [], PAGES_SCHEMA),
        create_small_dataframe(spark, [], URL_LIST_SCHEMA),
        rules_df,
    ).isEmpty()


def test_job_url_list_verdicts_match_reference_sql_without_python_udfs(
    spark, small, tmp_path, capsys
):
    urls = [
        None,
        "",
        "example.org/es/",
        "http://example.org",
        "http://EXAMPLE.ORG/es/?a#b",
        "x://notexample.org/es/",
    ]
    urls += [
        "http://example.org:80/es/",
        "http://É.com/de/#x",
        "http://a.com?/de/",
        "://org/",
        "a://b://c.org/\n/x",
    ]
    urls += ["http://example.org/EN/1", "http://" + "a." * 3000 + "example.org/en/19"]
    urls += stored(small, "pages")["url"].to_pylist()
    pages = pa.table({"page_id": range(len(urls)), "url": urls})
    data_dir = write_tables(tmp_path, pages=pages, labels=stored(small, "labels"))
    verdicts_df = jobs.url_filter(spark, data_dir)
    list_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_tables_equal(list_verdicts_df, run_sql(LISTED_URL_VERDICTS_SQL, data_dir))
    assert {row.verdict for row in verdicts_df.collect()} == {"allow", "block"}
    verdicts_df.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))

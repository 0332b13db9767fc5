import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import array_sort, col

from tests.llm.samples import with_conflicting_columns
from tests.support.tables import assert_rows_equal, create_df, read_dataset
from tidemill.llm import jobs, urls

LABELLED_SCHEMA = "url string, blocked boolean"


def reference_list_match(url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matches = [
        e
        for e in jobs.URL_LIST
        if f".{host}".endswith(f".{e.host}") and path.startswith(e.path)
    ]
    longest_match = max(
        matches, key=lambda entry: len(entry.host + entry.path), default=None
    )
    return (
        host,
        path,
        longest_match and longest_match.host + longest_match.path,
        longest_match and longest_match.verdict,
    )


def create_pages_df(spark, page_urls):
    return create_df(
        spark, [(page_id, url, None) for page_id, url in enumerate(page_urls)], "pages"
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Synthetic URLs with 2% label noise, blocked if they contain 'warez' or both 'free' and 'spins'."""
    rng, rows = random.Random(0), []
    for i in range(3000):
        name = rng.choice(["free", "daily", "open", "warez"])
        topic = rng.choice(["spins", "news", "books"])
        url = f"https://{name}-{rng.choice('abcdefgh')}.example.org/{topic}/{i}"
        rows.append(
            (
                url,
                (name == "warez" or (name, topic) == ("free", "spins"))
                != (rng.random() < 0.02),
            )
        )
    return create_df(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def rules(labelled):
    return urls.mine_rules(labelled)


def test_url_list_match_takes_precedence(spark, small_dir):
    expected = {
        page["page_id"]: reference_list_match(page["url"])
        for page in read_dataset(small_dir, "pages")
    }
    for row in jobs.url_verdicts(spark, small_dir).collect():
        *parts, verdict = expected.pop(row.page_id)
        assert row[1:5] == (*parts, verdict or ("block" if row.mined_rule else "allow"))
    assert not expected


def test_mined_rules_match_brute_force(labelled, rules):
    examples = labelled.select(urls.tokenize_url(col("url")), "blocked").collect()
    labels_by_itemset = {}
    for tokens, blocked in examples:
        for itemset in (
            itemset
            for size in (1, 2, 3)
            for itemset in combinations(sorted(tokens), size)
        ):
            labels_by_itemset.setdefault(itemset, []).append(blocked)
    min_support = 0.005 * sum(blocked for _, blocked in examples)
    itemset_stats = {
        itemset: (sum(labels), sum(labels) / (len(labels) + 2))
        for itemset, labels in labels_by_itemset.items()
    }
    candidates = {
        itemset: stats
        for itemset, stats in itemset_stats.items()
        if stats[0] >= min_support and stats[1] >= 0.9
    }
    expected = [
        (itemset, *stats)
        for itemset, stats in candidates.items()
        if not any(set(other) < set(itemset) for other in candidates)
    ]
    assert_rows_equal(
        rules.withColumn("combination", array_sort("combination")), expected
    )


def test_mined_rule_blocks_unseen_sites_unless_allowlisted(spark, rules):
    sites = [
        "free.example.io/spins",
        "free.example.io/news",
        "new.example.io/spins",
        "free.example.com/spins",
    ]
    classified_df = urls.classify_urls(
        create_pages_df(spark, [f"http://{site}" for site in sites]),
        jobs.URL_LIST,
        rules,
    )
    mined_rule = "name:free & path:spins"
    expected = [
        (0, "block", mined_rule),
        (1, "allow", None),
        (2, "allow", None),
        (3, "allow", mined_rule),
    ]
    assert_rows_equal(
        classified_df.select("page_id", "verdict", "mined_rule"), expected
    )


def test_edge_case_urls(spark, rules):
    page_urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "HTTP://WWW.Example.COM/en/x?y#z",
    ]
    page_urls += [
        "x://notexample.com/en/",
        "x://a.example.com/EN/",
        "x://É.net/fr/?u=http://b.com/",
        "x://a.net?/es/",
    ]
    page_urls += [
        "x://a.net:80/es/",
        "x://net/es/\n",
        "x://a.example.com/en/" + "long/" * 100_000,
    ]
    pages_df = create_pages_df(spark, page_urls).replace(3, None)
    classified_df = urls.classify_urls(
        with_conflicting_columns(pages_df.union(pages_df)), jobs.URL_LIST, rules
    )
    list_matches = [
        (None if page_id == 3 else page_id, *reference_list_match(url))
        for page_id, url in enumerate(page_urls)
    ]
    assert_rows_equal(
        classified_df.drop("mined_rule", "confidence"),
        2 * [(*row[:4], row[4] or "allow") for row in list_matches],
    )


def test_mines_rule_among_many_co_occurring_tokens(spark):
    path = "/".join(a + b for a in "bc" for b in "abcdefgh")
    suffix_labels = {"alpha/omega": True, "alpha": False, "omega": False}
    rows = [
        (f"http://a.example.org/{path}/{suffix}/{i}", blocked)
        for suffix, blocked in suffix_labels.items()
        for i in range(30)
    ]
    rules = urls.mine_rules(
        create_df(spark, [*rows, (None, True), ("x", None)], LABELLED_SCHEMA)
    )
    assert_rows_equal(
        rules.select(array_sort("combination"), "support"),
        [(["path:alpha", "path:omega"], 30)],
    )


def test_empty_tables(spark, rules):
    empty_rules = urls.mine_rules(create_df(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        urls.classify_urls(
            create_pages_df(spark, ["http://warez.example.org/"]), [], empty_rules
        ).select("verdict"),
        [("allow",)],
    )
    assert (
        urls.classify_urls(create_pages_df(spark, []), jobs.URL_LIST, rules).collect()
        == []
    )

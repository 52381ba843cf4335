"""Tests for URL rules, name segmentation and the naive Bayes classifier. All URLs are synthetic."""

import random
from itertools import product
from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackledger.llm import queries
from rackledger.llm.segmentation import viterbi_segment, segment_names, word_cost
from rackledger.llm.url_filter import classify_urls, train_url_model
from rackledger.llm.url_rules import UrlRule, match_url_rules
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, frame

pytestmark = pytest.mark.side_by_side

PAGES_SCHEMA = "page_id bigint, url string, html string"
WORDS_SCHEMA = "word string, count bigint"
RULES_SCHEMA = "verdict string, host string, path string"


def enumerate_splits(name):
    return (
        [
            [name[:i], *rest]
            for i in range(1, len(name) + 1)
            for rest in enumerate_splits(name[i:])
        ]
        if name
        else [[]]
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.text("abc", max_size=9),
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(1, 50)),
)
def test_viterbi_finds_minimum_cost_segmentation(name, counts):
    def compute_cost(words):
        return sum(word_cost(word, counts, 1000) for word in words)

    words = viterbi_segment(name, counts, 1000)
    assert "".join(words) == name
    assert compute_cost(words) == pytest.approx(
        min(map(compute_cost, enumerate_splits(name)))
    )


def test_segments_names_using_joined_word_counts(spark):
    word_counts_df = frame(
        spark,
        WORDS_SCHEMA,
        [("now", 90), ("here", 90), ("no", 5), ("where", 5), ("café", 9), ("the", 800)],
    )
    names_df = frame(
        spark, "name string", [("nowhere",), ("nowhere",), ("thezzqqcafé",), ("x",)]
    )
    actual = {
        name: words for name, words in segment_names(names_df, word_counts_df).collect()
    }
    assert actual == {
        "nowhere": ["now", "here"],
        "thezzqqcafé": ["the", "zzqq", "café"],
        "x": ["x"],
    }


def test_classifies_held_out_urls_by_segmented_words(spark):
    allowed_words = ["garden", "river", "library", "school", "bakery"]
    blocked_words = ["casino", "pills", "cheap", "bonus", "lucky"]
    urls = [
        (f"http://{a}{b}.test/page/{len(a)}", words is blocked_words)
        for words in (allowed_words, blocked_words)
        for a, b in product(words, words)
    ]
    train_df = frame(
        spark,
        "url string, blocked boolean",
        urls[::2] + [(None, True), ("http://river.test", None)],
    )
    model = train_url_model(
        train_df,
        frame(
            spark, WORDS_SCHEMA, [(word, 10) for word in allowed_words + blocked_words]
        ),
    )
    held_out = urls[1::2] + [("http://unknown.test/page/luckybonus", True)]
    pages_df = frame(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, None) for page_id, (url, _) in enumerate(held_out)],
    )
    expected = [
        (page_id, "block" if blocked else "allow")
        for page_id, (_, blocked) in enumerate(held_out)
    ]
    assert_rows(
        classify_urls(pages_df, [], model).select("page_id", "verdict"), expected
    )


def test_log_odds_match_manual_calculation_and_block_rule_wins_tie(spark):
    train_df = frame(
        spark,
        "url string, blocked boolean",
        [("x://aa/aa", True), ("x://aa", False), ("x://bb", False)],
    )
    model = train_url_model(train_df, frame(spark, WORDS_SCHEMA, []))
    rules = [UrlRule("allow", "bb"), UrlRule("block", "bb")]
    [row] = classify_urls(
        frame(spark, PAGES_SCHEMA, [(1, "x://bb/aa/bb/cc", None)]), rules, model
    ).collect()
    assert row.log_odds == pytest.approx(
        log(2 / 3) + log(2.75 / 1.75) + 2 * log(0.25 / 1.25), abs=1e-4
    )
    assert row.verdict == "block"


def test_rules_take_precedence_and_edge_case_urls_are_classified(spark):
    long_host = "a" * 5000 + ".org"
    cases = [
        ("http://casino.COM/?x=/", "casino.com", "/", "com/", "allow"),
        (
            "https://m.example.com/en/1#top",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://net/fr/a://b\nc", "net", "/fr/a://b\nc", "net/fr/", "block"),
        ("http://example.net/es", "example.net", "/es", None, "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://É.example.com:80/en/", "É.example.com:80", "/en/", None, "allow"),
        ("http://cheap-pills.org/", "cheap-pills.org", "/", None, "block"),
        ("http://buycheappills.org/", "buycheappills.org", "/", None, "block"),
        (f"http://{long_host}", long_host, "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = list(enumerate(cases)) + [(None, cases[9])] * 5
    pages_df = with_conflicting_columns(
        frame(
            spark,
            PAGES_SCHEMA,
            [
                (page_id, case[0], "<p>Buy it</p>" if page_id else None)
                for page_id, case in cases_with_ids
            ],
        )
    )
    result_df = queries.url_verdicts(spark, {"pages": pages_df})
    assert_rows(
        result_df.drop("log_odds"),
        [(page_id, *case[1:]) for page_id, case in cases_with_ids],
    )


def test_rule_list_and_dataframe_both_match_brute_force(spark):
    hosts = [
        ".".join(labels)
        for count in (1, 2, 3)
        for labels in product(["a", "ba", ""], repeat=count)
    ]
    paths = ["", "/", "/a", "/a/", "/a/é😀", "/b/a"]
    candidate_rules = list(
        map(UrlRule._make, product(["allow", "block"], hosts[:12], paths))
    )
    rules = random.Random(1).choices(candidate_rules, k=40)
    urls = [*product(hosts, paths), ("a.a", "/a"), ("x." * 3000, "/")]

    def find_longest_match(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), rule),
            default=None,
        )
        return (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, None)
        )

    for rules_input in (
        rules,
        with_conflicting_columns(frame(spark, RULES_SCHEMA, rules)),
    ):
        result_df = match_url_rules(
            frame(spark, "host string, path string", urls), rules_input
        )
        assert_rows(
            result_df.select("host", "path", "fit.*"),
            [(*url, *find_longest_match(*url)) for url in urls],
        )


def test_handles_skewed_host_null_rule_fields_and_empty_rules(spark):
    model = train_url_model(
        frame(spark, "url string, blocked boolean", []), frame(spark, WORDS_SCHEMA, [])
    )
    pages_df = spark.range(30_000).selectExpr(
        "id AS page_id", "concat('http://www.site.test/', id, '/x') AS url"
    )
    block_rules_df = spark.range(0, 30_000, 3).selectExpr(
        "'block'", "'site.test'", "concat('/', id, '/')"
    )
    incomplete_rules_df = frame(
        spark,
        RULES_SCHEMA,
        [("allow", "test", None), (None, "www.site.test", "/"), ("block", None, "/")],
    )
    verdicts_df = classify_urls(
        pages_df, incomplete_rules_df.union(block_rules_df), model
    ).selectExpr("page_id % 3 = 0", "rule = 'test/'", "verdict")
    expected = [(True, False, "block", 10_000), (False, True, "allow", 20_000)]
    assert_rows(verdicts_df.groupBy(1, 2, 3).count(), expected)
    assert_rows(
        classify_urls(pages_df.limit(1), incomplete_rules_df.limit(0), model).select(
            "rule", "verdict"
        ),
        [(None, "allow")],
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.url_verdicts(
        spark, {"pages": frame(spark, PAGES_SCHEMA, [])}
    ).isEmpty()

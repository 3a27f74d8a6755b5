"""The longest matching rule determines a URL's verdict. All URLs here are synthetic."""

import random

import pytest

from tests.llm.support import assert_native_plan, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, create_df
from wardtally.llm.queries import URL_RULES, url_verdicts
from wardtally.llm.url_filter import apply_url_rules, create_rules_df

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"
LONG_HOST = "a." * 50_000 + "example.net"
LONG_PATH = "/en" * 50_000

CASES = [
    (
        "http://WWW.Example.NET/en/a?x=/#y",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/a", "example.net", "/EN/a", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/x", "example.net:80", "/x", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("://net/", "net", "/", "net/", "block"),
    ("x://É.ORG/fr/http://a.net/", "É.org", "/fr/http://a.net/", "org/fr/", "allow"),
    ("http://example.com/de/\n", "example.com", "/de/\n", "example.com/de/", "block"),
    (
        f"http://{LONG_HOST}{LONG_PATH}",
        LONG_HOST,
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    ("example.net/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_url_edge_cases_with_null_and_duplicate_ids(spark):
    ids = [None, 1, 1]
    pages = create_df(
        spark, [(page_id, url) for page_id in ids for url, *_ in CASES], PAGES_SCHEMA
    )
    rules = with_conflicting_columns(create_rules_df(spark, URL_RULES))
    result_df = apply_url_rules(with_conflicting_columns(pages), rules)
    assert_rows_equal(
        result_df, [(page_id, *result) for page_id in ids for _, *result in CASES]
    )
    assert_native_plan(result_df)


def test_tie_breaking_and_rules_with_null_or_empty_fields(spark):
    rules = [
        *[("a.b", "/", "allow"), ("b", "/xy", "block")],
        *[("C", None, "allow"), ("c", "", "block"), ("c", "", "block")],
        *[(None, "/", "allow"), ("", "", "allow")],
    ]
    pages = create_df(
        spark, [(1, "http://a.b/xyz"), (2, "http://c"), (3, None)], PAGES_SCHEMA
    )
    result_df = apply_url_rules(
        pages, create_df(spark, rules, RULES_SCHEMA), default="block"
    )
    expected = [(1, "a.b/", "allow"), (2, "c", "block"), (3, None, "block")]
    assert_rows_equal(result_df.select("page_id", "rule", "verdict"), expected)


def test_hash_prefix_collisions_do_not_affect_results(spark, at_any_size):
    rng = random.Random(0)

    def generate_url_parts(max_length):
        host = ".".join(rng.choices("abc", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = {generate_url_parts(4): rng.choice(["allow", "block"]) for _ in range(400)}
    url_parts = [generate_url_parts(6) for _ in range(400)] + [("a.b.c", "/x")] * 200
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append(
            (page_id, host, path, best and "".join(best), rules.get(best, "allow"))
        )

    pages = create_df(
        spark,
        [(n, f"http://{h}{p}") for n, (h, p) in enumerate(url_parts)],
        PAGES_SCHEMA,
    )
    rules_df = create_df(
        spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
    )
    assert_rows_equal(apply_url_rules(pages, rules_df, prefix_bytes=1), expected)


def test_unknown_verdict_raises(spark):
    with pytest.raises(Exception, match="unknown verdict deny"):
        apply_url_rules(
            create_df(spark, [], PAGES_SCHEMA),
            create_rules_df(spark, [("net", "/", "deny")]),
        )


def test_empty_pages_or_rules(spark):
    assert_rows_equal(
        apply_url_rules(
            create_df(spark, [], PAGES_SCHEMA), create_rules_df(spark, URL_RULES)
        ),
        [],
    )
    result_df = apply_url_rules(
        create_df(spark, [(1, "http://a/b")], PAGES_SCHEMA), create_rules_df(spark, [])
    )
    assert_rows_equal(result_df, [(1, "a", "/b", None, "allow")])


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql(url_verdicts(spark, sample_dir), "url_verdicts", sample_dir)

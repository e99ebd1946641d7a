"""Tests for URL rules and path templates, using synthetic sites."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from medtally.llm import queries
from medtally.llm.statements import URL_RULE_VERDICTS
from medtally.llm.url_filters import Rule, TreeSettings, classify_urls
from tests.llm.support import collect_by_id, words


def make_pages_df(spark, rows, **extra_columns):
    columns = {"url": pa.array([url for url, _ in rows], pa.string())}
    columns["unwanted"] = pa.array([label for _, label in rows], pa.bool_())
    return spark.createDataFrame(
        pa.table(
            {
                **columns,
                **{name: [value] * len(rows) for name, value in extra_columns.items()},
            }
        )
    )


@pytest.fixture(scope="module")
def shop(spark):
    rows = [
        *(
            (f"http://shop.test/{category}/{n}.html", n == 0)
            for category in ("books", "music", "toys")
            for n in range(30)
        ),
        *(
            (f"http://shop.test/{category}/tag/{slug}", True)
            for category in ("books", "music", "toys")
            for slug in words(8, category)
        ),
        *((f"http://news.test/story/{n}", False) for n in range(40)),
        *((f"http://news.test/promo/{n:032x}", True) for n in range(40)),
        ("http://shop.test/toys/tag/unlabelled", None),
        ("http://shop.test/toys/99.html?x=1", None),
        ("http://news.test/promo/123e4567-e89b-12d3-a456-426614174000", None),
        ("http://news.test/promo/00000000000000000000000000000aaa/a/b/c", None),
        ("http://tiny.test/only", True),
    ]
    rules = [Rule("allow", "shop.test", "/books/tag/")]
    return collect_by_id(
        classify_urls(make_pages_df(spark, rows), rules, TreeSettings(max_depth=3)),
        "url",
    )


def test_similar_branches_are_merged_and_classified_together(shop):
    assert shop["http://shop.test/toys/tag/unlabelled"].template == "/*/tag/*"
    assert shop["http://shop.test/toys/tag/unlabelled"].verdict == "block"
    assert shop["http://shop.test/toys/99.html?x=1"].template == "/*/{n}.html"
    assert shop["http://shop.test/toys/99.html?x=1"].verdict == "allow"


def test_dissimilar_branches_are_not_merged(shop):
    promotion = shop["http://news.test/promo/123e4567-e89b-12d3-a456-426614174000"]
    host_unwanted_rate = (40 + 10 * 68 / 195) / (80 + 10)
    assert (promotion.template, promotion.verdict) == ("/promo/{id}", "block")
    assert promotion.purity == pytest.approx((40 + 10 * host_unwanted_rate) / (40 + 10))
    story = shop["http://news.test/story/1"]
    assert (story.template, story.verdict) == ("/story/{n}", "allow")
    assert (
        shop["http://news.test/promo/00000000000000000000000000000aaa/a/b/c"].template
        == "/promo/{id}/*/**"
    )


def test_single_label_does_not_block_and_rule_overrides_template(shop):
    assert shop["http://tiny.test/only"].verdict == "allow"
    assert {row.verdict for url, row in shop.items() if "/books/tag/" in url} == {
        "allow"
    }


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.com/en/1", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        (
            "HTTP://É.Example.COM/en/A?b=http://c/#d",
            "É.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("://net/es/\n#/fr/", "net", "/es/\n", "net/es/", "block"),
        ("://net/es/\n#/fr/", "net", "/es/\n", "net/es/", "block"),
        ("x://net?/fr/", "net", "", None, "allow"),
        ("x://net" + "/a" * 50_000, "net", "/a" * 50_000, None, "allow"),
    ]
    pages_df = make_pages_df(
        spark,
        [(case[0], None) for case in cases],
        host=1,
        shape="the caller's",
        key=2,
        verdict=3,
    )
    result = classify_urls(
        pages_df, queries.URL_RULES, TreeSettings(max_depth=2)
    ).collect()
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in result]
    assert sorted(actual, key=repr) == sorted(cases, key=repr) and {
        row.shape for row in result
    } == {"the caller's"}


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_pages_df(spark, [])).collect() == []


def test_query_matches_reference_sql_for_rule_based_verdicts(spark, sample_dir):
    connection = duckdb.connect().register(
        "pages", pq.read_table(f"{sample_dir}/pages.parquet")
    )
    result = queries.url_verdicts(spark, sample_dir).collect()
    expected = connection.execute(URL_RULE_VERDICTS).fetchall()
    assert sorted((*row[:4], row.rule and row.verdict) for row in result) == sorted(
        expected
    )
    assert all(
        row.verdict == ("block" if row.purity >= 0.6 else "allow")
        for row in result
        if not row.rule
    )

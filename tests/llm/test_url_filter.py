"""Check URL filter verdicts against reference SQL and hand-written expected results."""

import re

import duckdb
import pytest

from gridloom.llm import queries, recipe
from gridloom.llm.url_filter import apply_url_rules
from tests.llm.support import physical_plan
from tests.support.compare import assert_same_rows

RULE_SCHEMA = "verdict string, host string, path string"


def collect_verdicts(spark, urls, rules, **options):
    rows = apply_url_rules(
        spark.createDataFrame([(url,) for url in urls], "url string"), rules, **options
    ).collect()
    assert len(rows) == len(urls)
    return {row.url: (row.rule, row.verdict) for row in rows}


def test_url_verdicts_match_reference_sql(spark, odd_corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{odd_corpus}/pages.parquet").create_view("pages")
        expected = (
            connection.sql(queries.load_corpus_sql("url_verdicts")).arrow().read_all()
        )
    result = queries.url_verdicts(spark, odd_corpus)
    assert_same_rows(result, expected)
    assert not re.search("Python|Arrow", physical_plan(result))


def test_hosts_match_on_label_boundaries_and_longest_rule_takes_precedence(spark):
    # All URLs are synthetic test data.
    expected = {
        "https://WWW.Example.COM/en/a?b": ("www.example.com/en/", "allow"),
        "https://a.b.example.com/en/" + "x" * 100_000: ("example.com/en/", "block"),
        "https://example.com/EN/": ("com/", "allow"),
        "https://badexample.com/en/": ("com/", "allow"),
        "x://net/fr/#://example.com/en/": ("net/fr/", "block"),
        "https://example.com?/en/": (None, "allow"),
        "https://example.net:80/es/": (None, "allow"),
        "https://example.net/es": (None, "allow"),
        "example.net/es/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    assert collect_verdicts(spark, expected, recipe.url_rules(spark)) == expected


def test_handles_ties_partial_path_segments_and_malformed_rules(spark):
    rules = [
        *[("allow", "A.test", "/x"), ("block", "a.test", "/x")] * 2,
        ("allow", "b.c.test", None),
        ("block", "c.test", "/y"),
        (None, "test", "/"),
        ("allow", None, "/"),
        ("allow", "tes", "t/"),
    ]
    expected = {
        "http://a.test/xyz": ("a.test/x", "block"),
        "http://b.c.test/y": ("b.c.test", "allow"),
        "http://d.test/": (None, "block"),
    }
    assert (
        collect_verdicts(
            spark, expected, spark.createDataFrame(rules, RULE_SCHEMA), default="block"
        )
        == expected
    )


@pytest.mark.usefixtures("cramped")
def test_full_digests_resolve_prefix_collisions_in_salted_join(spark):
    rules = spark.createDataFrame(
        [("block", f"h{n}.test", "/") for n in range(0, 1200, 2)], RULE_SCHEMA
    )
    verdicts = collect_verdicts(
        spark,
        [f"http://h{n}.test/" for n in [*range(1200), *[0] * 600]],
        rules,
        prefix_bytes=1,
    )
    assert [verdicts[f"http://h{n}.test/"][1] for n in range(1200)] == [
        "block",
        "allow",
    ] * 600


def test_handles_empty_rules_and_column_collisions(spark):
    pages = spark.createDataFrame(
        [("http://a.test/p", 1, 2, 3)], "url string, Host int, stem int, `a.b` int"
    )
    row = apply_url_rules(pages, spark.createDataFrame([], RULE_SCHEMA)).first()
    assert row.asDict() == {
        **{"url": "http://a.test/p", "stem": 2, "a.b": 3},
        **{"host": "a.test", "path": "/p", "rule": None, "verdict": "allow"},
    }

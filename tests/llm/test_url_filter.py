import re

import duckdb
from pyspark.sql.functions import col

from gaugeline.llm import queries
from gaugeline.llm.bloom_cascade import BloomCascade
from gaugeline.llm.url_filter import filter_urls, create_rule_table
from gaugeline.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.made_up import get_physical_plan, with_conflicting_columns
from tests.made_up import make_shuffled_df

RULES = [
    *queries.SITE_RULES,
    ("block", "Bad.example.org", None),
    ("allow", "both.example.org", "/"),
    ("block", "both.example.org", "/"),
    ("allow", "a.tie.test", "/"),
    ("block", "tie.test", "/a/"),
    ("block", None, "/"),
]
# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "https://WWW.Example.COM/en/a?x=/y#z",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://xwww.example.com/en/1",
        "xwww.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com?to=/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("ftp://É.net/fr/x://y\nz", "É.net", "/fr/x://y\nz", "net/fr/", "block"),
    ("://net/es/", "net", "/es/", "net/es/", "block"),
    (
        "http://" + "a." * 50_000 + "net/es/",
        "a." * 50_000 + "net",
        "/es/",
        "net/es/",
        "block",
    ),
    ("http://x.bad.example.org", "x.bad.example.org", "", "bad.example.org", "block"),
    ("http://both.example.org/", "both.example.org", "/", "both.example.org/", "block"),
    ("http://a.tie.test/a/", "a.tie.test", "/a/", "a.tie.test/", "allow"),
    ("example.net/fr/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_longest_matching_rule_without_join(spark):
    pages = with_conflicting_columns(
        make_shuffled_df(spark, [case[:1] for case in CASES * 2], "url STRING"),
        "key",
        "host",
        "rule",
    )
    verdicts = filter_urls(pages, create_rule_table(spark, RULES))
    assert_same_rows(verdicts, [(url, "own", *outcome) for url, *outcome in CASES * 2])
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(verdicts))


def test_applies_long_rule_list_in_multiple_passes(spark):
    pages = make_shuffled_df(spark, [case[:1] for case in CASES], "url STRING")
    assert_same_rows(
        filter_urls(pages, create_rule_table(spark, RULES), rules_per_pass=4), CASES
    )


def test_empty_tables(spark):
    assert filter_urls(
        make_shuffled_df(spark, [], "url STRING"), create_rule_table(spark, RULES)
    ).isEmpty()
    verdicts = filter_urls(
        make_shuffled_df(spark, [("http://a.test/",)], "url STRING"),
        create_rule_table(spark, []),
        default="block",
    )
    assert_same_rows(verdicts.select("rule", "verdict"), [(None, "block")])


def test_bloom_cascade_is_exact_on_its_universe(spark):
    universe = spark.range(20_000).select("id", col("id").cast("string").alias("key"))
    members = universe.filter("id % 40 = 0")
    cascade = BloomCascade.build(members, universe.union(universe), bits_per_key=3)
    assert len(cascade.levels) > 3
    assert_same_rows(universe.filter(cascade.holds(col("key"))), members)


def test_url_verdicts_match_reference_sql(spark, stored_tables):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(stored_tables, "pages")).create_view("pages")
        expected = connection.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert {row[3:] for row in expected} >= {
        (None, "allow"),
        (None, "block"),
        ("net/fr/", "block"),
    }
    assert_same_rows(queries.url_verdicts(spark, stored_tables), expected)

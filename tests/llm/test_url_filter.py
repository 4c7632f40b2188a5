"""Token-indexed filtering gives the same verdicts as evaluating every rule against every URL."""

import random
import re

from pyspark.sql.functions import lit

from spokehouse.llm import jobs
from spokehouse.llm.url_filter import (
    filter_urls,
    index_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.corpus import write_table
from tests.support import row_multiset, make_dataframe, get_physical_plan

PAGES_SCHEMA = "page_id long, url string"
PATTERNS_SCHEMA = "verdict string, pattern string"

URL_VERDICT_CASES = [
    (
        "https://WWW.Example.COM/en/A?x#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://casino.com/", "casino.com", "/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x://net/es/1\n2", "net", "/es/1\n2", "net/es/", "block"),
    ("http://a.org/b.net/fr/?u=http://c.net/fr/", "a.org", "/b.net/fr/", None, "allow"),
    ("http://ÄB.org#/", "Äb.org", "", None, "allow"),
    ("http://best-casino.org/", "best-casino.org", "/", None, "block"),
    ("http://adult-education.org/", "adult-education.org", "/", None, "allow"),
    (
        f"http://a.org/{'x/' * 50_000}Login",
        "a.org",
        f"/{'x/' * 50_000}Login",
        None,
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def matches_pattern(pattern, target):
    wildcard_regexes = {"*": ".*", "^": r"([^\w.%-]|$)"}
    body = "".join(
        wildcard_regexes.get(char, re.escape(char)) for char in pattern.strip("|")
    )
    start = r"^([^/?]*\.)?" * pattern.startswith("||")
    end = "$" * pattern.endswith("|")
    return re.search(start + body + end, target, re.IGNORECASE)


def test_site_rules_take_precedence_over_pattern_rules(spark, tmp_path):
    pages_df = make_dataframe(
        spark, PAGES_SCHEMA, enumerate(case[0] for case in URL_VERDICT_CASES)
    )
    result_df = jobs.page_url_verdicts(spark, write_table(tmp_path, "pages", pages_df))
    assert [row[1:5] for row in sorted(result_df.collect())] == [
        case[1:] for case in URL_VERDICT_CASES
    ]
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(result_df)
    )


def test_random_pattern_verdicts_match_brute_force(spark, no_broadcasts):
    rng = random.Random(1)

    def make_random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(3, max_parts)))

    words = ["ad", "ads", "Shop", "x1", ".", "-"]
    targets = [
        f"{make_random_string(words, 5).lower()}/{make_random_string([*words, '/', '?'], 9)}"
        for _ in range(400)
    ]
    bodies = (make_random_string([*words, "/", "*", "^"], 6) for _ in range(300))
    patterns = {
        rng.choice(["", "||"]) + body + rng.choice(["", "|"]) for body in bodies
    }
    rules = [(rng.choice(["allow", "block"]), pattern) for pattern in sorted(patterns)]
    matches_per_url = (
        [(len(p), v, p) for v, p in rules if matches_pattern(p, target)]
        for target in targets
    )
    expected = [
        (n, *max(matches, default=(0, "none", None))[1:])
        for n, matches in enumerate(matches_per_url)
    ]
    assert len({row[2] for row in expected}) > 30
    pages_df = make_dataframe(
        spark, PAGES_SCHEMA, enumerate(f"http://{target}" for target in targets)
    )
    result_df = filter_urls(
        pages_df,
        compile_pattern_rules(make_dataframe(spark, PATTERNS_SCHEMA, rules)),
        default="none",
    )
    assert row_multiset(result_df.select("page_id", "verdict", "rule")) == row_multiset(
        expected
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    token_by_pattern = {
        "||shop.com/cart^": "cart",
        "||shop.com/car*": "shop",
        "part*": "",
    }
    rules_df = compile_pattern_rules(
        make_dataframe(
            spark, PATTERNS_SCHEMA, [("block", pattern) for pattern in token_by_pattern]
        )
    )
    probes_df = make_dataframe(
        spark, "token string", [("com",)] * 9 + [("shop",)] * 3 + [("cart",)]
    )
    assert (
        dict(index_rules(rules_df, probes_df).select("rule", "token").collect())
        == token_by_pattern
    )


def test_handles_ties_nulls_duplicates_column_collisions_and_empty_input(spark):
    sites = [
        ("allow", "A.org", None),
        ("block", "a.org", ""),
        (None, "b", "/"),
        ("block", None, "/"),
    ]
    rules_df = compile_site_rules(
        make_dataframe(spark, "verdict string, host string, path string", sites * 2)
    )
    urls = [(1, "http://a.org"), (1, "http://a.org"), (None, "http://a.org.b/")]
    pages_df = make_dataframe(spark, PAGES_SCHEMA, urls).withColumns(
        {"host": lit(1), "token": lit(2)}
    )
    result_df = filter_urls(pages_df, rules_df).select("page_id", "rule", "verdict")
    assert row_multiset(result_df) == row_multiset(
        [(1, "a.org", "block")] * 2 + [(None, None, "allow")]
    )
    assert row_multiset(filter_urls(pages_df, rules_df.limit(0)).select("verdict")) == {
        ("allow",): 3
    }
    assert filter_urls(pages_df.limit(0), rules_df).collect() == []


def test_preserves_duplicate_rows_in_skewed_input(spark, no_broadcasts):
    pages_df = spark.range(25_003).selectExpr(
        "if(id < 3, id, 7) AS page_id", "'x://a/cart' AS url"
    )
    rules_df = compile_pattern_rules(
        make_dataframe(spark, PATTERNS_SCHEMA, [("block", "/car*"), ("allow", "a*")])
    )
    result_df = filter_urls(pages_df, rules_df).select("page_id", "verdict")
    assert row_multiset(result_df) == {
        (0, "block"): 1,
        (1, "block"): 1,
        (2, "block"): 1,
        (7, "block"): 25_000,
    }

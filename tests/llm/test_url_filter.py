import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulcast.llm import url_filter
from haulcast.llm.url_filter import RULE_SCHEMA, SITE_RULES, apply_url_rules
from haulcast.session import create_lookup_table

# All URLs in this module are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme.com/",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/A?b#c",
    "x://a.com?/en/",
    "http://www.example.com/EN/",
    "http://badexample.com/en/",
    "http://a.example.com/en",
    "http://example.com:80/en/",
    "http://a.net/es/#x",
    "http://net/fr/\n",
    "http://İ.example.com/en/é",
    "http://a.org/?u=http://b.com/",
    "http://m.adult-x.example.org/",
    "http://adult.com/",
    "http://a.org/x/setup.exe",
    "http://a.org/a.exe/b",
    "http://" + "a." * 50_000 + "example.com/en/" + "b/" * 50_000,
]


def split(url):
    without_scheme = (url or "").partition("://")[2]
    host, slash, path = re.split("[?#]", without_scheme)[0].partition("/")
    return re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path


def fits(pattern, host, path):
    """Match the pattern against the path and the host or any parent domain, with no index and unrestricted backtracking."""

    def glob_to_regex(glob):
        wildcard_regexes = {"*": ".*", "^": "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"}
        return "".join(wildcard_regexes.get(char, re.escape(char)) for char in glob)

    host_pattern, slash, path_pattern = pattern.partition("/")
    path_pattern = (
        path_pattern[:-1] if path_pattern.endswith("$") else path_pattern + "*"
    )
    host_match = re.fullmatch(
        rf"(?:.*\.)?{glob_to_regex(host_pattern.lower() or '*')}", host, re.S
    )
    return bool(
        host_match and re.fullmatch(glob_to_regex(slash + path_pattern), path, re.S)
    )


def test_site_rules_take_precedence_over_keyword_blocklist(spark, sample_dir, tmp_path):
    urls = [*pd.read_parquet(f"{sample_dir}/pages.parquet").url, *EDGE_CASE_URLS]
    pd.DataFrame({"page_id": range(len(urls)), "url": urls}).to_parquet(
        tmp_path / "pages.parquet"
    )
    actual = sorted(url_filter.url_verdicts(spark, str(tmp_path)).collect())
    assert len(actual) == len(urls)
    for row, url in zip(actual, urls):
        host, path = split(url)
        matching_rules = [
            rule
            for rule in SITE_RULES
            if f".{host}".endswith("." + rule.partition("/")[0])
            and path.startswith("/" + rule.partition("/")[2])
        ]
        rule = max(matching_rules, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == SITE_RULES.get(rule, "block" if row.pattern else "allow")
    patterns = {
        url: row.pattern
        for row, url in zip(actual, urls)
        if url in EDGE_CASE_URLS and row.pattern
    }
    assert patterns == {
        "http://m.adult-x.example.org/": "*^adult^*",
        "http://a.org/x/setup.exe": "/*.exe$",
    }


@pytest.mark.parametrize("max_bytes", [url_filter.MAX_BROADCAST_BYTES, 0])
def test_indexed_lookup_matches_brute_force(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", max_bytes)
    rng = random.Random(5)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(0, max_parts)))

    host_parts = ["a", "b", "ab", ".", ".", "-", "é"]
    path_parts = ["a", "B", "ab", "/", ".", "+", "(", "\\"]
    urls = [
        f"s://{random_string(host_parts, 6)}/{random_string(path_parts, 5)}"
        for _ in range(400)
    ] + EDGE_CASE_URLS[:-1]
    patterns = [
        random_string([*host_parts, *"*^A"], 4)
        + "/"
        + random_string([*path_parts, *"*^"], 3)
        + random_string("$", 1)
        for _ in range(150)
    ]
    rules = [
        (pattern, rng.choice(["allow", "block"]), rng.randint(0, 1))
        for pattern in [*patterns, "b", "a.*"]
    ]
    pages_df = create_lookup_table(spark, enumerate(urls), "page_id long, url string")
    ignored_rules = [(None, "block", 9), ("", "block", 9)]
    actual = sorted(
        apply_url_rules(
            pages_df,
            create_lookup_table(spark, rules * 2 + ignored_rules, RULE_SCHEMA),
            "block",
        ).collect()
    )

    assert len(actual) == len(urls) and len({row.rule for row in actual}) > 20
    for row, url in zip(actual, urls):
        matching_rules = [
            (rank, len(rule), verdict, rule)
            for rule, verdict, rank in rules
            if fits(rule, *split(url))
        ]
        assert (row.verdict, row.rule) == max(
            matching_rules, default=(0, 0, "block", None)
        )[2:]


def test_rules_are_indexed_by_rarest_complete_token(spark):
    url_tokens = [
        (str(i), token)
        for i, token in enumerate(["com"] * 5 + ["shop"] * 2 + ["/en"] * 3 + [""] * 5)
    ]
    rules = [
        (pattern, "block")
        for pattern in ("shop.com/en/", "sh*.com/en/", "*op.com/en", "*ho*")
    ]
    index_df = url_filter.index_rules(
        create_lookup_table(spark, rules, "pattern string, verdict string"),
        create_lookup_table(spark, url_tokens, "address string, token string"),
    )
    token_by_pattern = {row.pattern: row.token for row in index_df.collect()}
    assert token_by_pattern == {
        "shop.com/en/": "shop",
        "sh*.com/en/": "/en",
        "*op.com/en": "com",
        "*ho*": "",
    }


def test_handles_duplicate_rows_column_name_collisions_and_empty_tables(spark):
    extra_cols = [
        F.lit(name).alias(name)
        for name in ("page", "address", "host", "verdict", "size", "salt", "a.b")
    ]
    page_id_col = F.when(F.col("id") % 2 == 0, F.col("id")).alias("page_id")
    pages_df = spark.range(1000).select(
        page_id_col, F.lit("http://a.net/es/").alias("url"), *extra_cols
    )
    rules_df = url_filter.build_corpus_rules(spark)
    actual = apply_url_rules(pages_df, rules_df).collect()
    assert len(actual) == 1000
    assert {(row.page.verdict, row.verdict, row.rule) for row in actual} == {
        ("verdict", "block", "net/es/")
    }
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert (
        apply_url_rules(pages_df.limit(1), rules_df.limit(0)).first().verdict == "allow"
    )


def test_rejects_invalid_verdicts_and_too_many_unindexed_rules(spark):
    pages_df = create_lookup_table(spark, [("http://a.com/",)], "url string")
    with pytest.raises(ValueError, match="verdict other"):
        apply_url_rules(
            pages_df, create_lookup_table(spark, [("com/", None, 0)], RULE_SCHEMA)
        )
    with pytest.raises(ValueError, match="no whole token"):
        apply_url_rules(
            pages_df,
            create_lookup_table(
                spark, [(f"*{i}*", "block", 0) for i in range(101)], RULE_SCHEMA
            ),
        )

"""Tests for URL rule matching with the digest index. All hosts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles

from nearkin.llm.reports import URL_RULES
from nearkin.llm.url_filter import build_index, filter_urls, probe
from tests.compare import assert_rows_equal
from tests.llm.samples import assert_columns_preserved, add_clashing_columns

RULES_SCHEMA = "host string, path string, verdict string"
LONG_HOST = "a." * 100_000 + "example.com"


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_parses_urls_and_applies_expected_rules(spark):
    cases = [
        (
            "https://Blog.EXAMPLE.com/en/A?x=/#y",
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "unlisted"),
        ("x://É.net/fr/a://b.com/\n", "É.net", "/fr/a://b.com/\n", "net/fr/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "unlisted"),
        ("://net/es/#", "net", "/es/", "net/es/", "block"),
        ("http://a.spam.example", "a.spam.example", "", "spam.example", "block"),
        (f"http://{LONG_HOST}/en/", LONG_HOST, "/en/", "example.com/en/", "block"),
        *[("example.com/en/", "", "", None, "unlisted")] * 2,
        ("", "", "", None, "unlisted"),
        (None, "", "", None, "unlisted"),
    ]
    extra_rules = [("Spam.example", None, "block"), ("spam.example", "", "allow")]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("example.co", "m", "block"),
        ("example.com", "/EN/", None),
    ]
    index = build_index(
        spark.createDataFrame([*URL_RULES, *extra_rules, *invalid_rules], RULES_SCHEMA)
    )
    input_df = add_clashing_columns(create_urls_df(spark, [case[0] for case in cases]))
    result_df = filter_urls(input_df, index, default="unlisted")
    assert_rows_equal(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert_columns_preserved(result_df, input_df, ["host", "path", "rule", "verdict"])
    assert filter_urls(create_urls_df(spark, []), index).isEmpty()


def test_multi_segment_index_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        return ".".join(rng.choices("abc", k=rng.randint(2, 5))), "/" + "".join(
            rng.choices("xé/", k=3)
        )

    rule_urls = [generate_host_and_path() for _ in range(400)]
    rules = {
        (host, path[: rng.randint(2, 4)]): rng.choice("AB") for host, path in rule_urls
    }
    urls = [generate_host_and_path() for _ in range(1_000)]
    expected = []
    for host, path in urls:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append(
            (
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )

    index = build_index(
        spark.createDataFrame([(*rule, rules[rule]) for rule in rules], RULES_SCHEMA),
        segment_bytes=4_000,
    )
    assert len(index.files) > 3
    assert_rows_equal(
        filter_urls(
            create_urls_df(spark, [f"x://{host}{path}" for host, path in urls]), index
        ).drop("url"),
        expected,
    )


def test_index_files_are_sorted_segments_with_zero_copy_reads(spark):
    rules_df = spark.range(3_000).selectExpr(
        "concat('h', id, '.example') AS host", "'/é' AS path", "'block' AS verdict"
    )
    index = build_index(rules_df, segment_bytes=20_000)
    keys = []
    assert len(index.files) == index.n_segments > 10
    for filename in index.files:
        allocated_before = pa.total_allocated_bytes()
        segment = pa.ipc.open_stream(pa.memory_map(SparkFiles.get(filename))).read_all()
        assert pa.total_allocated_bytes() <= allocated_before
        digests = segment["digest"].to_pylist()
        assert (
            digests == sorted(digests)
            and len({digest % index.n_segments for digest in digests}) == 1
        )
        keys += segment["key"].to_pylist()
    assert sorted(keys) == sorted(
        f"h{i}.example{path}" for i in range(3_000) for path in ("", "/é")
    )


def test_probe_resolves_hash_collisions_by_key():
    segment = pa.record_batch(
        {"digest": [-5, 7, 7, 7, 9], "key": ["a", "b", "c", "d", "e"]}
    )
    query_indices, match_indices = probe(
        segment, np.array([7, 7, 8, -5, 99]), pa.array(["d", "x", "c", "a", "e"])
    )
    assert (query_indices.tolist(), match_indices.tolist()) == ([0, 3], [3, 0])


def test_uses_default_verdict_without_rules(spark):
    result_df = filter_urls(
        create_urls_df(spark, ["http://a.com/"]),
        build_index(spark.createDataFrame([], RULES_SCHEMA)),
    )
    assert_rows_equal(result_df.select("rule", "verdict"), [(None, "allow")])

from collections import Counter
from fnmatch import fnmatchcase
from itertools import product

import pytest

from roadpulse.llm import url_filter
from roadpulse.llm.queries import URL_RULES, url_verdicts
from roadpulse.llm.queries_sql import URL_VERDICTS
from roadpulse.llm.url_filter import (
    apply_url_rules,
    build_rule_index,
    create_rule_table,
)
from roadpulse.sources.local import create_local_df
from tests.compare import assert_same_rows, run_sql
from tests.llm.helpers import uses_python_worker, with_conflicting_columns


def make_pages_df(spark, rows):
    return create_local_df(spark, rows, "page_id bigint, url string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    # Synthetic URLs.
    long_path = "/es/" + "/".join(map(str, range(20_000)))
    expected = {
        "https://WWW.Example.com/en/a?x=/fr/": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?a=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "http://É.org/a.net/es/": ("É.org", "/a.net/es/", None, "allow"),
        "x://net/fr/\n://b": ("net", "/fr/\n://b", "net/fr/", "block"),
        f"http://{'a.' * 50_000}net/es/": (
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        f"http://a.net{long_path}": ("a.net", long_path, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = apply_url_rules(
        make_pages_df(spark, enumerate(expected)), create_rule_table(spark, URL_RULES)
    )
    assert [row[1:] for row in sorted(verdicts_df.collect())] == list(expected.values())
    assert not uses_python_worker(verdicts_df)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    urls = [
        "http://a.example.com/en/ads",
        "http://b.example.com/en/x",
        "http://example.com/fr/ad",
    ]
    rules = ["example.com/fr/", "a.example.com/en/", "com/en/ad", "exam*.com", "*"]
    index_df = build_rule_index(
        make_pages_df(spark, enumerate(urls)),
        create_rule_table(spark, [("block", rule) for rule in rules]),
    )
    entries_by_rule = {row.rule: (row.token, row.n_urls) for row in index_df.collect()}
    assert entries_by_rule == dict(
        zip(rules, [("/fr", 1), ("a", 1), ("/en", 2), ("com", 3), ("", 3)], strict=True)
    )


@pytest.mark.parametrize("broadcast_limit", [0, url_filter.MAX_BROADCAST_BYTES])
def test_wildcard_rules_match_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", broadcast_limit)
    hosts = ["a.com", "ads-1.net", "x.ads-.net", "bads-1.net", "com"]
    host_paths = list(product(hosts, ["", "/", "/ad", "/a+d/x", "/x/ads"]))
    patterns = list(
        product(["com", "a.com", "ads-*.net", "*s-1.net"], ["", "/a", "/*/ad", "/a+d/"])
    )
    rules = [
        (("allow", "block")[n % 3 == 0], host, path)
        for n, (host, path) in enumerate(patterns)
        if n != 12
    ]
    rules.append(("block", *rules[1][1:]))

    def brute_force_match(host, path):
        matching_rules = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if fnmatchcase(f".{host}", f"*.{rule_host}")
            and fnmatchcase(path, f"{rule_path}*")
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        return rule, verdict

    pages_df = make_pages_df(
        spark,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(host_paths)],
    )
    verdicts_df = apply_url_rules(
        pages_df,
        create_rule_table(
            spark, [(verdict, host + path) for verdict, host, path in rules]
        ),
        "block",
    )
    assert sorted(verdicts_df.collect()) == [
        (n, *host_path, *brute_force_match(*host_path))
        for n, host_path in enumerate(host_paths)
    ]


def test_handles_duplicate_rows_null_ids_edge_case_rules_and_conflicting_columns(spark):
    pages_df = make_pages_df(
        spark,
        [(1, "http://a.net/es/"), (1, "http://a.net/es/"), (None, "http://a.com/")],
    )
    rules_df = create_rule_table(
        spark,
        [("block", "NET/es/"), ("block", "NET/es/"), ("block", None), ("block", "")],
    )
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages_df, "host", "token", "rule", "verdict"),
        with_conflicting_columns(rules_df, "token", "count"),
    )
    expected = [
        (1, "a.net", "/es/", "NET/es/", "block"),
        (None, "a.com", "/", None, "allow"),
    ]
    assert Counter(verdicts_df.collect()) == Counter(expected)


def test_handles_empty_inputs_and_rejects_unknown_verdict(spark):
    single_page_df = make_pages_df(spark, [(1, "http://a.com/")])
    assert (
        apply_url_rules(
            make_pages_df(spark, []), create_rule_table(spark, URL_RULES)
        ).count()
        == 0
    )
    assert apply_url_rules(single_page_df, create_rule_table(spark, [])).collect() == [
        (1, "a.com", "/", None, "allow")
    ]
    with pytest.raises(Exception, match="must be allow or block"):
        apply_url_rules(single_page_df, create_rule_table(spark, [("deny", "com/")]))


def test_report_matches_reference_sql(spark, sample_data):
    assert_same_rows(
        url_verdicts(spark, sample_data), run_sql(sample_data, URL_VERDICTS, ["pages"])
    )

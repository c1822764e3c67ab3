import hashlib
import random
from collections import Counter
from itertools import count

import pytest

from spendmatch.llm import queries, queries_sql
from spendmatch.llm.url_filter import (
    PREFIX_BYTES,
    classify_urls,
    build_rule_table,
    expand_site_expressions,
)
from tests.duck import assert_matches_sql
from tests.llm.corpus import collect_multiset, table

RULES_SCHEMA = "host string, path string, verdict string"
# Each case is a synthetic URL followed by its expected host, path, rule and verdict.
CASES = [
    (
        "https://example.com/en/a?x=/#y",
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    (
        "http://A.WWW.Example.COM/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    (
        "x://É.net/fr/\nhttp://b.com/",
        "É.net",
        "/fr/\nhttp://b.com/",
        "net/fr/",
        "block",
    ),
    ("://net/es/", "net", "/es/", "net/es/", "block"),
    (
        f"a://{'x.' * 9000}net/es{'/y' * 9000}",
        f"{'x.' * 9000}net",
        f"/es{'/y' * 9000}",
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def collect_url_verdicts(spark, pages, rules, **options):
    return collect_multiset(
        classify_urls(
            table(spark, pages, "page_id long, url string"),
            table(spark, rules, RULES_SCHEMA),
            **options,
        )
    )


def test_classifies_known_urls_with_null_ids_and_duplicate_rows(spark):
    rows = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    actual = collect_url_verdicts(
        spark, [(page_id, case[0]) for page_id, case in rows], queries.URL_RULES
    )
    assert actual == Counter((page_id, *case[1:]) for page_id, case in rows)


def test_tie_breaking_prefers_longer_host_then_block_verdict(spark):
    rules = [("a.org", "/x", "allow"), ("org", "/xyz", "block"), (None, "/", "block")]
    rules += [("B.org", None, "allow"), ("b.org", "", "block")]
    assert set(
        collect_url_verdicts(spark, [(1, "h://a.org/xyz"), (2, "h://b.org")], rules)
    ) == {
        (1, "a.org", "/xyz", "a.org/x", "allow"),
        (2, "b.org", "", "b.org", "block"),
    }


def test_large_rule_set_matches_brute_force_without_broadcast_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)

    def generate_host_and_path(max_path_length):
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_path_length)))

    def classify_brute_force(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        ranked = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in matching_rules
        ]
        return host, path, *max(ranked, default=(0, 0, None, "allow"))[2:]

    rules = [
        (*generate_host_and_path(8), rng.choice(["allow", "block"])) for _ in range(200)
    ]
    sites = [generate_host_and_path(12) for _ in range(500)]
    actual = collect_url_verdicts(
        spark, [(n, f"h://{host}{path}") for n, (host, path) in enumerate(sites)], rules
    )
    assert actual == Counter(
        (n, *classify_brute_force(*site)) for n, site in enumerate(sites)
    )


def test_site_expressions_use_only_rules_for_matching_host(spark):
    rules = [("a.org", "/" + "x" * length, "block") for length in range(50)] + [
        ("b.org", "/", "block")
    ]
    hosts = ["www.a.org", "www.b.org", "www.c.org"]
    sites = spark.createDataFrame(
        [(host, "/" + "y" * 80) for host in hosts], "site_host string, site_path string"
    )
    expressions = expand_site_expressions(
        sites, build_rule_table(table(spark, rules, RULES_SCHEMA)), [2]
    )
    assert collect_multiset(expressions.select("site_host")) == {
        ("www.a.org",): 50,
        ("www.b.org",): 1,
    }


def test_hash_prefix_collision_is_not_a_match(spark):
    host_by_prefix = {}
    for host in (f"site{n}.org" for n in count()):
        if (
            colliding_host := host_by_prefix.setdefault(
                hashlib.sha256(f"{host}/".encode()).digest()[:PREFIX_BYTES], host
            )
        ) != host:
            break
    actual = collect_url_verdicts(
        spark,
        [(1, f"h://{host}/"), (2, f"h://{colliding_host}/")],
        [(colliding_host, "/", "block")],
    )
    assert set(actual) == {
        (1, host, "/", None, "allow"),
        (2, colliding_host, "/", f"{colliding_host}/", "block"),
    }


def test_unknown_verdict_raises_error(spark):
    with pytest.raises(Exception, match="must be allow or block, not maybe"):
        collect_url_verdicts(spark, [], [("a.org", "/", "maybe")])


def test_empty_tables(spark):
    assert not collect_url_verdicts(spark, [], queries.URL_RULES)
    assert set(
        collect_url_verdicts(spark, [(1, "h://a.org/")], [], default="block")
    ) == {(1, "a.org", "/", None, "block")}


def test_query_matches_sql_without_python_udfs_or_cross_joins(spark, medium_data):
    verdicts = queries.url_verdicts(spark, medium_data)
    assert_matches_sql(verdicts, queries_sql.URL_VERDICTS_SQL, medium_data)
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )

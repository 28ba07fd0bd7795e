import random
import re

import duckdb

from loanloom.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from loanloom.llm.url_filter import apply_url_rules, build_rule_table
from loanloom.sources.tables import literal_table
from tests.llm.corpus import collect_by_id, make_indexed_df, uses_python_worker

PAGE_SCHEMA = "page_id bigint, url string"


def classify_urls(spark, urls, rules=URL_RULES, **options):
    result = collect_by_id(
        apply_url_rules(
            make_indexed_df(spark, urls, PAGE_SCHEMA),
            build_rule_table(spark, rules),
            **options,
        )
    )
    return [tuple(result[i][2:]) for i in range(len(urls))]


def test_url_verdicts_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
    result = url_verdicts(spark, data_dir)
    assert not uses_python_worker(result)
    assert sorted(map(tuple, result.collect())) == sorted(
        connection.execute(URL_VERDICTS_SQL).fetchall()
    )


def test_url_parsing_and_rule_precedence(spark):
    long_path = "/de/" + "x/" * 200_000
    cases = {
        "https://WWW.Example.NET/en/1?x=/de/": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1#top": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        f"x://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert classify_urls(spark, list(cases)) == list(cases.values())


def test_hash_prefix_collisions_are_resolved_by_full_digest(spark, either_join):
    rng = random.Random(3)

    def random_host_and_path():
        host = ".".join(rng.choices("abcde", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xyz/", k=rng.randint(2, 5)))

    rules = [
        (*host_and_path, rng.choice(["allow", "block"]))
        for host_and_path in sorted({random_host_and_path() for _ in range(600)})
    ]
    urls = ["http://" + "".join(random_host_and_path()) for _ in range(400)] + [
        "http://a.b/xy"
    ] * 200

    def expected_row(url):
        host, path = re.match("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return host, path, *max(matching_rules, default=(0, 0, None, "review"))[2:]

    assert classify_urls(spark, urls, rules, prefix_bytes=1, default="review") == [
        expected_row(url) for url in urls
    ]


def test_handles_conflicting_incomplete_and_missing_rules(spark):
    rules = [("A.org", None, "allow"), ("a.org", "", "block")]
    rules += [(None, "/", "block"), ("", "", "block"), ("b.org", "", None)]
    verdicts = [
        row[2:]
        for row in classify_urls(spark, ["x://a.org", "x://b.org/", None], rules)
    ]
    assert verdicts == [("a.org", "block"), (None, "allow"), (None, "allow")]
    assert classify_urls(spark, ["x://a.org/"], []) == [("a.org", "/", None, "allow")]


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    pages = literal_table(
        spark,
        [("x://a.net/", "mine", "old")] * 2,
        "url string, site string, verdict string",
    )
    rules = build_rule_table(spark, URL_RULES)
    expected = {
        "url": "x://a.net/",
        "site": "mine",
        "host": "a.net",
        "path": "/",
        "rule": "net/",
        "verdict": "block",
    }
    assert [row.asDict() for row in apply_url_rules(pages, rules).collect()] == [
        expected
    ] * 2
    assert apply_url_rules(pages.limit(0), rules).collect() == []

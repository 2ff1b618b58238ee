"""Tests comparing the range join of URLs and rules with a brute-force reference."""

import random
import re
from collections import Counter

from stockflow.llm.queries import URL_RULES, page_verdicts
from stockflow.llm.url_filters import apply_url_rules
from tests.llm.corpus import make_dataframe, read_sample_rows


def run_url_filter(spark, pages, rules, default="allow"):
    rules = spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )
    result_df = apply_url_rules(
        make_dataframe(spark, pages, "page_id long, url string"), rules, default
    )
    return Counter(map(tuple, result_df.collect()))


def brute_force_filter(pages, rules, default="allow"):
    for page_id, url in pages:
        match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (match[1].encode().lower().decode(), match[2]) if match else ("", "")
        )
        matching_rules = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        yield page_id, host, path, *max(matching_rules, default=(None, default))[-2:]


def test_builtin_rules_handle_edge_case_urls(spark):
    # Synthetic test URLs.
    cases = {
        "https://M.Example.ORG/es/a?x=/": (
            "m.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "ftp://com/de/x://org/\n": ("com", "/de/x://org/\n", "com/de/", "block"),
        "://É.sitcom/de/": ("É.sitcom", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    expected = Counter((n, *case) for n, case in enumerate(cases.values()))
    assert run_url_filter(spark, enumerate(cases), URL_RULES) == expected


def test_nested_and_tied_rules_match_reference_on_skewed_urls(spark):
    rng = random.Random(4)

    def random_host():
        return ".".join(
            rng.choices(["a", "b", "ab", "a-b", "", "🙂"], k=rng.randint(1, 4))
        )

    def random_path():
        return "".join(
            rng.choices(["/", "/a", "/ab", "/🙂", "/\uffff"], k=rng.randint(0, 3))
        )

    long_path = "/long" * 20_000
    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(600)
    ]
    rules.append(("allow", "b", long_path))
    pages = [
        (n % 1900 or None, f"x://{random_host()}{random_path()}") for n in range(2000)
    ]
    pages += [(7, "x://a.b/a")] * 1000
    pages += [(8, f"x://a.b{long_path}/"), (9, f"x://b{long_path[:-1]}")]
    assert run_url_filter(spark, pages, rules, "block") == Counter(
        brute_force_filter(pages, rules, "block")
    )


def test_handles_rules_with_nulls_and_mixed_case_hosts(spark):
    rules = [
        ("block", "A.Test", None),
        ("allow", None, "/long"),
        (None, "a.test", "/long"),
    ]
    actual = run_url_filter(spark, [(1, "x://a.test/long")], rules)
    assert list(actual) == [(1, "a.test", "/long", "a.test", "block")]


def test_handles_empty_pages_or_rules(spark):
    assert not run_url_filter(spark, [], URL_RULES)
    assert list(run_url_filter(spark, [(1, "x://a/")], [], "block")) == [
        (1, "a", "/", None, "block")
    ]


def test_sample_page_verdicts_match_reference(spark, sample_dir):
    pages = read_sample_rows(sample_dir(0.1), "pages", "page_id", "url")
    actual = Counter(map(tuple, page_verdicts(spark, sample_dir(0.1)).collect()))
    assert actual == Counter(brute_force_filter(pages, URL_RULES))

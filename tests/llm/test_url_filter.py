"""Tests for URL rules and path templates. All hosts are fictitious."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from cohortloom.llm import url_filter
from cohortloom.llm.jobs import URL_RULES, url_verdicts
from cohortloom.llm.url_filter import UrlRule, classify_urls
from tests.llm.corpus import uses_python_workers, with_conflicting_columns
from tests.support import assert_rows_equal

NAMES = "ann bob cyd dee eli fay gus hal ivy jon".split()


def test_longest_matching_rule_takes_precedence(table):
    expected = [
        (
            "https://Www.Example.ORG/es/1?q",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("ftp://com/de/a\nb", "com", "/de/a\nb", "com/de/", "block"),
        ("x://É.com/fr/?u=http://b.com/de/", "É.com", "/fr/", "com/fr/", "allow"),
        ("http://" + "a/" * 50_000, "a", "/" + "a/" * 49_999, None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        table("url string", *(row[:1] for row in expected))
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert classified_df.columns == [
        *pages_df.columns,
        "path",
        "rule",
        "template",
        "purity",
    ]
    assert not uses_python_workers(classified_df)


def test_templates_propagate_labels_to_unlabelled_urls(table):
    rows = [
        (f"http://a.test/user/{name}/ads", True) for name in NAMES for _ in range(3)
    ]
    rows += [(f"http://a.test/user/{name}/bio", False) for name in NAMES]
    rows += [(f"http://a.test/news/{n}.html", False) for n in range(10)]
    rows += [
        (f"http://b.test/{section}/{n}", True)
        for section in ("bets", "slots")
        for n in range(12)
    ]
    rows += [(f"http://b.test/mixed/{n}", n % 10 < 7) for n in range(100)]
    rows += [
        (f"http://c.test/{section}/{n}", True)
        for section in ("bets", "slots")
        for n in range(12)
    ]
    unlabelled = [
        ("http://a.test/user/zoe/ads", "/user/*/ads", "block"),
        ("http://a.test/user/zoe/bio", "/user/*/bio", "allow"),
        ("http://a.test/news/2031.html", "/news/{n}.html", "allow"),
        ("http://a.test/f/0123456789abcdef0123/*", "/f/{hex}/{sign}", "allow"),
        ("http://b.test/mixed/777", "/mixed/{n}", "allow"),
        ("http://c.test/slots/99", "/{bad}/{n}", "block"),
        ("http://d.test/user/zoe/ads", "/user/zoe/ads", "allow"),
    ]
    pages_df = table(
        "url string, spam boolean", *rows, *((row[0], None) for row in unlabelled)
    )
    results = (
        classify_urls(pages_df, is_bad=col("spam")).filter("spam IS NULL").collect()
    )
    assert_rows_equal(
        [(row.url, row.template, row.verdict) for row in results], unlabelled
    )
    purity = {row.url: row.purity for row in results}
    host_rate = (30 + 5 * 0.1) / (50 + 5)
    assert purity["http://a.test/user/zoe/ads"] == pytest.approx(
        (30 + 5 * host_rate) / (30 + 5)
    )
    assert purity["http://d.test/user/zoe/ads"] == pytest.approx(0.1)


def reference_merges(labels_by_segment: dict[str, list]) -> dict[str, str]:
    """Map each mergeable child segment of a node to its wildcard, based on its URL labels."""
    groups, merges = defaultdict(dict), {}
    for segment, labels in labels_by_segment.items():
        n = len(labels) - labels.count(None)
        n_bad = labels.count(True)
        if abs(2 * n_bad - n) > 1.96 * math.sqrt(n):
            groups["{bad}" if 2 * n_bad > n else "{good}"][segment] = n, n_bad
        elif len(labels) < 5:
            groups["*"][segment] = n, n_bad
    for wildcard, group in groups.items():
        total, total_bad = map(sum, zip(*group.values()))
        for segment, (n, n_bad) in group.items():
            should_merge = wildcard == "*" and len(group) >= 8
            if wildcard != "*" and n < total:
                rate = total_bad / total
                diff = n_bad / n - (total_bad - n_bad) / (total - n)
                should_merge = abs(diff) <= 1.96 * math.sqrt(
                    rate * (1 - rate) * (1 / n + 1 / (total - n))
                )
            if should_merge and segment not in ("*", "{bad}", "{good}"):
                merges[segment] = wildcard
    return merges


def reference_tree(rows: list[tuple]) -> list[tuple]:
    """Compute the expected template, purity and verdict for each (URL, label) row."""
    paths = [re.sub("[0-9]+", "{n}", url).split("/")[2:] for url, _ in rows]
    changed = True
    while changed:
        nodes, changed = defaultdict(lambda: defaultdict(list)), False
        for path, (_, label) in zip(paths, rows):
            for depth in range(1, len(path)):
                nodes[tuple(path[:depth])][path[depth]].append(label)
        merges = {node: reference_merges(children) for node, children in nodes.items()}
        for path in paths:
            for depth in range(1, len(path)):
                if wildcard := merges[tuple(path[:depth])].get(path[depth]):
                    path[depth], changed = wildcard, True
                    break

    def smoothed_rate(target: list[str], depth: int | None, prior: float) -> float:
        labels = [
            label
            for path, (_, label) in zip(paths, rows)
            if path[:depth] == target[:depth]
        ]
        return (labels.count(True) + 5 * prior) / (len(labels) - labels.count(None) + 5)

    purities = [
        smoothed_rate(path, None, smoothed_rate(path, 1, 0.1)) for path in paths
    ]
    return [
        (url, "/" + "/".join(path[1:]), purity, "block" if purity >= 0.8 else "allow")
        for (url, _), path, purity in zip(rows, paths, purities)
    ]


def test_templates_purities_and_verdicts_match_reference_tree(table):
    rng, rows = random.Random(1), []
    spam_rates = {"bets": 0.97, "slots": 0.95, "news": 0.03, "blog": 0.05, "user": 0.5}
    for section in rng.choices(list(spam_rates), k=900):
        tail = [
            rng.choice(NAMES) + rng.choice("abcde"),
            "p",
            rng.choice(("7", "12", "x")),
        ]
        url = "/".join(
            [f"http://{rng.choice('aab')}.test", section, *tail[: rng.randrange(4)]]
        )
        rows.append(
            (url, rng.random() < spam_rates[section] if rng.random() < 0.7 else None)
        )
    classified_df = classify_urls(
        table("url string, spam boolean", *rows), is_bad=col("spam")
    )
    expected = reference_tree(rows)
    assert {"/{bad}/*/p/x", "/user/*/p"} & {row[1] for row in expected}
    assert_rows_equal(
        classified_df.select("url", "template", "purity", "verdict"), expected
    )


def test_converged_hosts_are_excluded_from_later_passes(table, monkeypatch):
    hosts_per_pass = []
    original_steps = url_filter._steps

    def spy_steps(paths):
        hosts_per_pass.append({row.host for row in paths.select("host").collect()})
        return original_steps(paths)

    monkeypatch.setattr(url_filter, "_steps", spy_steps)
    urls = [f"http://flat.test/{name}" for name in NAMES[:3]]
    urls += [f"http://wide.test/{name}" for name in NAMES]
    urls += [f"http://deep.test/{name}/{name}/{name}" for name in NAMES]
    rows = [(url, "deep" in url) for url in urls]
    classified_df = classify_urls(
        table("url string, spam boolean", *rows), is_bad=col("spam")
    )
    assert_rows_equal(
        classified_df.select("url", "template", "purity", "verdict"),
        reference_tree(rows),
    )
    assert [len(hosts) for hosts in hosts_per_pass] == [3, 2, 2, 1, 1, 1, 1]
    assert hosts_per_pass[-1] == {"deep.test"}


def test_block_rule_takes_precedence_at_equal_length(table):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/xy")]
    classified_df = classify_urls(table("url string", ("http://a.test/xyz",)), rules)
    assert_rows_equal(classified_df.select("rule", "verdict"), [("test/xy", "block")])


def test_empty_input_returns_no_verdicts(table):
    assert classify_urls(table("url string"), URL_RULES).collect() == []


def test_spam_keyword_blocks_only_when_prevalent_in_template(spark, table, tmp_path):
    spam = [f"http://a.test/offer/{n}?go=Casino" for n in range(30)] + [
        "http://a.test/offer/77"
    ]
    news = [f"http://b.test/story/{n}?tag=alphabets" for n in range(30)]
    news.append("http://b.test/story/77?tag=casino")
    pages_df = table("page_id long, url string", *enumerate(spam + news))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    counts_df = url_verdicts(spark, str(tmp_path)).groupBy("host", "verdict").count()
    assert_rows_equal(counts_df, [("a.test", "block", 31), ("b.test", "allow", 31)])


def test_url_verdicts_classifies_every_page(spark, small_dir):
    verdicts_df = url_verdicts(spark, small_dir)
    assert verdicts_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    pages_df = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id")
    assert_rows_equal(
        verdicts_df.filter("verdict IN ('allow', 'block')").select("page_id"),
        pages_df.collect(),
    )

"""Test URL rules on hand-written examples and host reputation on synthetic labels."""

import numpy as np
import pytest

from postlens.llm.queries import URL_RULES, evaluate_urls
from postlens.llm.url_filter import (
    HostReputation,
    UrlRule,
    classify_urls,
    propagate_labels_to_pages,
)
from postlens.operators import skew
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.helpers import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    PAGES_SCHEMA,
    read_parquet_records,
    with_conflicting_columns,
)

OUTCOMES_SCHEMA = "url STRING, bad BOOLEAN"


def fit_from_host_counts(spark, host_counts):
    """Fit a HostReputation from a mapping of host to (bad, good) page counts."""
    rows = [
        (f"http://{host}/", n < num_bad)
        for host, (num_bad, num_good) in host_counts.items()
        for n in range(num_bad + num_good)
    ]
    return HostReputation.fit(
        make_df(spark, [*rows, ("http://unlabelled.org/", None)], OUTCOMES_SCHEMA)
    )


def pages(spark, urls):
    return make_df(spark, [(n, url) for n, url in enumerate(urls)], PAGES_SCHEMA)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.com/x?q=/en/": ("a.com", "/x", "com/", "allow"),
        "https://m.EXAMPLE.com/en/1#top": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://É.com?x=/": ("É.com", "", None, "allow"),
        "http://a.net/es/"
        + "\n" * 10**5: ("a.net", "/es/" + "\n" * 10**5, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        pages(spark, expected), "host", "rule", "bad_rate", "site"
    )
    reputation = fit_from_host_counts(spark, {})
    classified_df = classify_urls(
        pages_df.union(pages_df), reputation, [*URL_RULES, UrlRule("block", "com")]
    )
    actual = collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict", "site"
    )
    assert (
        actual[::2]
        == actual[1::2]
        == [(n, *row, "extra") for n, row in enumerate(expected.values())]
    )
    assert classify_urls(pages(spark, []), reputation).isEmpty()


def test_reputation_is_pooled_within_registered_domain(spark, monkeypatch):
    host_counts = {
        f"{subdomain}.fine{n}.co.uk": (2, 18) for n in range(20) for subdomain in "ab"
    }
    host_counts |= {f"{n}.farm.co.uk": (19, 1) for n in range(5)} | {
        "unlucky.fine0.co.uk": (2, 0)
    }
    reputation = fit_from_host_counts(spark, host_counts)
    expected = {
        "http://0.farm.co.uk/": "block",
        "http://me@unseen.farm.co.uk.:8080/": "block",
        "http://0.farm.co.uk/pardoned/": "allow",
        "http://unlucky.fine0.co.uk/": "allow",
        "http://unseen.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
    }
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 5)
    classified_df = classify_urls(
        pages(spark, expected), reputation, [UrlRule("allow", "uk", "/pardoned/")]
    )
    assert dict(collect_sorted_rows(classified_df, "url", "verdict")) == expected


def test_fit_recovers_prior_and_outperforms_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(3, 7, 600)
    bad_counts = rng.binomial(12, true_rates)
    hosts = [f"{n:03}.example.org" for n in range(600)]
    reputation = fit_from_host_counts(
        spark, {host: (int(n), 12 - int(n)) for host, n in zip(hosts, bad_counts)}
    )
    assert reputation.strengths["site"] == pytest.approx(10, rel=0.25)

    assessed_df = reputation.assess(make_df(spark, zip(hosts), "host STRING"))
    _, estimated_rates, lower_bounds = map(
        np.array, zip(*collect_sorted_rows(assessed_df))
    )
    assert np.mean((estimated_rates - true_rates) ** 2) < 0.65 * np.mean(
        (bad_counts / 12 - true_rates) ** 2
    )
    assert np.mean(lower_bounds <= true_rates) == pytest.approx(0.95, abs=0.04)


def test_propagates_document_labels_to_source_pages(spark):
    docs_df = make_df(
        spark,
        [(7, "hi\nsalt && pepper"), (8, "plain prose"), (9, None)],
        DOCUMENTS_SCHEMA,
    )
    html_pages = [
        "<p>hi<p>salt &amp;&amp; pepper",
        "<b>plain prose</b>",
        "<p>other",
        None,
    ]
    pages_df = make_df(
        spark, [(n, str(n), html) for n, html in enumerate(html_pages)], PAGES_SCHEMA
    )
    labels_df = make_df(
        spark, [(7, 0), (7, 0), (8, 1), (9, 0), (None, 0)], LABELS_SCHEMA
    )
    assert collect_sorted_rows(
        propagate_labels_to_pages(pages_df, docs_df, labels_df)
    ) == [("0", True), ("1", False)]


def test_classifies_every_crawled_page(spark, data_dir):
    actual = collect_sorted_rows(
        evaluate_urls(spark, data_dir),
        "page_id",
        "verdict",
        "bad_rate",
        "bad_rate_bound",
    )
    assert [row[0] for row in actual] == sorted(
        row["page_id"] for row in read_parquet_records(data_dir, "pages")
    )
    assert {row[1] for row in actual} == {"allow", "block"}
    assert all(0 <= lower_bound < rate < 0.5 for *_, rate, lower_bound in actual)

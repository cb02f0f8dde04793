"""Tests for URL parsing, rule matching and site reputation. All hosts are fictional."""

from __future__ import annotations

import math
from itertools import product
from statistics import NormalDist

import numpy as np
import pytest

from starmill.llm import reputation, urls
from starmill.llm.beta import beta_quantile
from starmill.llm.queries import URL_RULES
from starmill.sources.scratch import materialize
from tests.helpers import assert_rows_equal, collect_rows, table
from tests.llm.corpora import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"
OUTCOME_SCHEMA = "url string, bad boolean"


def make_outcomes(spark, counts: dict[str, tuple[int, int]]):
    """Build an outcomes DataFrame from per-site (bad, labelled) page counts."""
    rows = [
        (f"http://{site}/{n}", n < bad)
        for site, (bad, labelled) in counts.items()
        for n in range(labelled)
    ]
    return table(spark, OUTCOME_SCHEMA, rows)


def beta_probability(alpha: float, beta: float, share: float) -> float:
    """Evaluate the beta CDF at `share` using its hypergeometric series."""
    if share > (alpha + 1) / (alpha + beta + 2):
        return 1 - beta_probability(beta, alpha, 1 - share)
    indices = np.arange(5_000)
    series = (
        1 + np.cumprod((alpha + beta + indices) / (alpha + 1 + indices) * share).sum()
    )
    log_scale = math.lgamma(alpha + beta) - math.lgamma(alpha + 1) - math.lgamma(beta)
    return (
        math.exp(log_scale + alpha * math.log(share) + beta * math.log1p(-share))
        * series
    )


@pytest.mark.parametrize("probability", [0.01, 0.05, 0.5])
def test_beta_quantile_inverts_cdf_for_skewed_shapes(spark, probability):
    shapes_df = table(
        spark,
        "alpha double, beta double",
        product([0.05, 0.1, 0.9, 1.0, 2.5, 30.0, 1_000.0], repeat=2),
    )
    actual = collect_rows(
        shapes_df.withColumn("share", beta_quantile("alpha", "beta", probability))
    )
    assert np.array([beta_probability(*row) for row in actual]) == pytest.approx(
        probability, abs=1e-4
    )


def test_beta_quantile_handles_very_large_and_zero_parameters(spark):
    shapes_df = table(
        spark, "alpha double, beta double", [(0.0, 5.0), (5.0, 0.0), (3e9, 7e9)]
    )
    actual = dict(
        collect_rows(shapes_df.select("alpha", beta_quantile("alpha", "beta", 0.05)))
    )
    normal_quantile = NormalDist(0.3, math.sqrt(0.3 * 0.7 / 1e10)).inv_cdf(0.05)
    assert actual == pytest.approx({0.0: 0.0, 5.0: 1.0, 3e9: normal_quantile}, abs=1e-8)


def test_suffix_list_supports_wildcards_and_exceptions(spark):
    suffixes = ["*.zz", "!www.zz", "deep.co.zz", "co.yy"]
    expected = [
        ("a.shop.co.zz", "shop.co.zz", "co.zz"),
        ("a.www.zz", "www.zz", "zz"),
        ("a.b.deep.co.zz", "b.deep.co.zz", "deep.co.zz"),
        ("a.shop.co.yy", "shop.co.yy", "co.yy"),
        ("a.shop.yy", "shop.yy", "yy"),
        ("zz", "zz", "zz"),
    ]
    df = table(spark, "site string", [row[:1] for row in expected])
    assert_rows_equal(
        df.select(
            "site",
            urls.extract_registered_domain(df.site, suffixes),
            urls.extract_public_suffix(df.site, suffixes),
        ),
        expected,
    )


def test_extracts_host_and_path_and_matches_longest_rule(spark):
    expected = [
        (
            "HTTP://WWW.Example.COM/en/A?q=/fr/#x",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "x://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("x://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://example.com?/en/", "example.com", "", None, None),
        ("x://net/es/\nb://c/", "net", "/es/\nb://c/", "net/es/", "block"),
        ("x://É.net:80/es/", "É.net:80", "/es/", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    host = urls.extract_host("url")
    path = urls.extract_path("url")
    rule = urls.match_longest_rule(host, path, URL_RULES)
    df = table(spark, "url string", [row[:1] for row in expected])
    assert_rows_equal(
        df.select("url", host, path, rule["rule"], rule["verdict"]), expected
    )


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = [
        ("x://me:pw@a.b.shop.co.uk.:8080", "a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("x://a.shop.test", "a.shop.test", "shop.test", "test"),
        ("x://intranet", "intranet", "intranet", "intranet"),
        ("x://192.0.2.1:80", "192.0.2.1", "192.0.2.1", ""),
        ("x://[::1]:80", "[::1]", "[::1]", ""),
    ]
    site = urls.normalize_host(urls.extract_host("url"))
    df = table(spark, "url string", [row[:1] for row in expected])
    assert_rows_equal(
        df.select(
            "url",
            site,
            urls.extract_registered_domain(site),
            urls.extract_public_suffix(site),
        ),
        expected,
    )


def test_recovers_prior_strength_and_shrinkage_reduces_error(spark):
    rng = np.random.default_rng(0)
    rate_by_site = {
        f"s{n}.big.test": rate for n, rate in enumerate(rng.beta(3, 7, 1_500))
    }
    outcomes_df = make_outcomes(
        spark,
        {site: (rng.binomial(12, rate), 12) for site, rate in rate_by_site.items()},
    )
    sites, *columns = zip(
        *collect_rows(reputation.site_reputation(outcomes_df, outcomes_df))
    )
    labelled, bad, prior, mean, lower_bound = map(np.array, columns)
    strength = np.median((bad - labelled * mean) / (mean - prior))
    assert strength == pytest.approx(10, rel=0.2) and prior == pytest.approx(
        0.3, abs=0.02
    )
    cdf_values = list(
        map(
            beta_probability,
            mean * (strength + 12),
            (1 - mean) * (strength + 12),
            lower_bound,
        )
    )
    assert np.array(cdf_values) == pytest.approx(0.05, abs=1e-4)
    true_rates = [rate_by_site[site] for site in sites]
    assert math.dist(mean, true_rates) < 0.8 * math.dist(bad / labelled, true_rates)


def test_unlabelled_sites_use_domain_prior_and_one_bad_label_does_not_block(spark):
    counts = {f"{host}.good{n}.test": (n % 3, 30) for n in range(8) for host in "abc"}
    counts |= {f"{host}.spam.test": (28, 30) for host in "abc"} | {
        "unlucky.good0.test": (1, 1)
    }
    verdicts = {
        "a.spam.test/": "block",
        "new.spam.test/": "block",
        "a.spam.test/appealed/": "allow",
        "unlucky.good0.test/": "allow",
        "new.good1.test/": "allow",
        "never.seen.example/": "allow",
    }
    pages_df = table(
        spark, PAGE_SCHEMA, enumerate(f"https://{address}" for address in verdicts)
    )
    reputation_df = reputation.site_reputation(pages_df, make_outcomes(spark, counts))
    classified_df = reputation.classify_urls(
        pages_df, reputation_df, [urls.UrlRule(urls.ALLOW, "spam.test", "/appealed/")]
    )
    assert_rows_equal(
        classified_df.select("page_id", "verdict"), enumerate(verdicts.values())
    )


def test_classifies_every_edge_case_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "x://a.test/" + "p" * 200_000),
        *[(4, "x://a.test/")] * 2,
        (None, "://"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, rows), "host", "site", "verdict", "name", "bad"
    )
    outcomes_df = with_conflicting_columns(
        table(spark, OUTCOME_SCHEMA, [(None, False), ("x://a.test/", None)]),
        "name",
        "labelled",
    )
    reputation_df = materialize(
        reputation.site_reputation(pages_df, outcomes_df), "reputation"
    )
    assert_rows_equal(
        reputation_df.select("site", "labelled", "bad"), [("", 1, 0), ("a.test", 0, 0)]
    )
    assert_rows_equal(
        reputation.classify_urls(pages_df, reputation_df).select("page_id", "verdict"),
        [(n, "allow") for n, _ in rows],
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = table(spark, PAGE_SCHEMA, [])
    assert_rows_equal(
        reputation.classify_urls(
            pages_df,
            reputation.site_reputation(pages_df, table(spark, OUTCOME_SCHEMA, [])),
        ),
        [],
    )

"""Tests for URL rules and host reputation. All hosts are synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from caseloom.llm import jobs, jobs_sql
from caseloom.llm.host_reputation import (
    compute_host_reputation,
    posterior_lower_bound,
    estimate_prior_strength,
)
from caseloom.llm.url_filter import classify_urls
from caseloom.session import create_small_df
from tests.llm.corpus import to_sorted_tuples, run_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_by_key, collect_column

PAGES = "page_id long, url string"
OUTCOMES = "url string, is_bad boolean"

URL_TEST_CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/en/#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "http://example.org/en/123",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://com/de/a://b.org/", "com", "/de/a://b.org/", "com/de/", "block"),
    ("http://É.com/fr/\n1", "É.com", "/fr/\n1", "com/fr/", "allow"),
    ("http://" + "a." * 20_000 + "net/", "a." * 20_000 + "net", "/", None, "allow"),
    ("file:///de/", "", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_url_rules_match_hand_computed_results(spark):
    indexed_cases = [
        *enumerate(URL_TEST_CASES),
        (0, URL_TEST_CASES[0]),
        (None, URL_TEST_CASES[1]),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, [(n, row[0]) for n, row in indexed_cases], PAGES)
    )
    result_df = classify_urls(
        pages_df, create_small_df(spark, [], OUTCOMES), jobs.URL_RULES
    )
    expected = [(page_id, *row[1:]) for page_id, row in indexed_cases]
    assert to_sorted_tuples(
        result_df.select(result_df.columns[:5])
    ) == to_sorted_tuples(expected)


def test_url_filter_job_matches_sql(spark, training_dir):
    pages = pq.read_table(f"{training_dir}/pages.parquet")
    actual = jobs.filter_page_urls(spark, training_dir).toArrow()
    assert_same_rows(
        actual.select(range(4)), run_sql(jobs_sql.URL_RULE_MATCHES, pages=pages)
    )
    assert all(
        0 < row["bad_rate_low"] < row["bad_rate"] < 0.5 for row in actual.to_pylist()
    )


def test_rejects_malformed_rule():
    with pytest.raises(ValueError, match="example.org"):
        classify_urls(None, None, {"example.org": "block"})


def test_hosts_with_few_labelled_pages_shrink_toward_domain_prior(uncoalesced):
    def make_outcomes(host, n_bad, n_good):
        return [(f"http://{host}/{n}", n < n_bad) for n in range(n_bad + n_good)]

    outcomes = [
        row
        for n in range(30)
        for row in make_outcomes(f"h{n % 3}.site{n // 3}.co.uk", n % 4, 25)
    ]
    outcomes += [
        row for n in range(6) for row in make_outcomes(f"h{n}.spam.co.uk", 20, n % 3)
    ]
    outcomes += make_outcomes("twice.site1.co.uk", 2, 0) * 50 + make_outcomes(
        "twice.spam.co.uk", 2, 0
    )
    outcomes += make_outcomes("rogue.site2.co.uk", 200, 5)
    outcomes += [(None, True), ("http://h1.site1.co.uk/unlabelled", None)]
    expected_verdicts = {
        "http://h1.site1.co.uk/": "allow",
        "http://twice.site1.co.uk/": "allow",
        "http://unseen.co.uk/": "allow",
        "http://10.0.0.1/": "allow",
        "http://rogue.site2.co.uk/": "block",
        "http://twice.spam.co.uk/": "block",
        "http://me@h1.spam.co.uk.:8080/": "block",
        "http://h1.spam.co.uk/contact": "allow",
    }
    pages_df = create_small_df(uncoalesced, list(enumerate(expected_verdicts)), PAGES)
    outcomes_df = with_conflicting_columns(
        create_small_df(uncoalesced, outcomes, OUTCOMES)
    )
    actual = collect_by_key(
        classify_urls(pages_df, outcomes_df, {"spam.co.uk/contact": "allow"}), "page_id"
    )
    assert {
        url: actual[n]["verdict"] for n, url in enumerate(expected_verdicts)
    } == expected_verdicts
    assert [actual[n]["domain"] for n in (1, 2, 3)] == [
        "site1.co.uk",
        "unseen.co.uk",
        "10.0.0.1",
    ]
    baseline_rate, rate_in_good_domain, rate_in_bad_domain = (
        actual[n]["bad_rate"] for n in (0, 1, 5)
    )
    assert baseline_rate < 0.1 < rate_in_good_domain < 0.8 < rate_in_bad_domain < 1


def test_registered_domains_follow_a_suffix_list(spark, tmp_path):
    rules = [
        "// a comment",
        "",
        "uk",
        "co.uk  ignored",
        "*.ck",
        "!www.ck",
        "*.a.b.io",
        "公司.cn",
    ]
    (tmp_path / "suffixes.dat").write_text("\n".join(rules), encoding="utf-8")
    expected_domains = {
        "x.y.co.uk": "y.co.uk",
        "x.y.uk": "y.uk",
        "x.y.z.ck": "y.z.ck",
        "x.www.ck": "www.ck",
        "w.x.y.a.b.io": "x.y.a.b.io",
        "x.y.b.io": "b.io",
        "x.y.公司.cn": "y.公司.cn",
        "x.y.xn--55qx5d.cn": "y.xn--55qx5d.cn",
        "x.y.unlisted": "y.unlisted",
        "ck": "ck",
    }
    pages_df = create_small_df(
        spark,
        [(n, f"http://{host}/") for n, host in enumerate(expected_domains)],
        PAGES,
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    labels_df = create_small_df(spark, [], "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    result_df = jobs.filter_page_urls(
        spark, str(tmp_path), suffix_file=f"{tmp_path}/suffixes.dat"
    )
    assert (
        dict(to_sorted_tuples(result_df.select("host", "domain"))) == expected_domains
    )


def test_posterior_matches_hand_computed_value(spark):
    outcomes_df = create_small_df(
        spark, [("a.b.c", n < 3) for n in range(4)], "host string, is_bad boolean"
    )
    prior_strength = 2
    for _ in ("suffix", "domain", "host"):
        prior_strength = prior_strength * 10 / (10 + prior_strength + 1)
    assert compute_host_reputation(outcomes_df).first().bad_rate == pytest.approx(
        (3 + prior_strength / 2) / (4 + prior_strength)
    )


@pytest.mark.parametrize("strength", [3, 40])
def test_recovers_prior_strength_from_simulated_hosts(spark, strength):
    rng = np.random.default_rng(strength)
    means = np.repeat(rng.uniform(0.1, 0.7, 20), 200)
    sizes = rng.integers(1, 80, len(means))
    bad_counts = rng.binomial(sizes, rng.beta(means * strength, (1 - means) * strength))
    hosts_df = create_small_df(
        spark,
        list(zip(means, sizes, bad_counts)),
        "domain double, n_labelled long, n_bad long",
    )
    assert estimate_prior_strength(hosts_df, "domain") == pytest.approx(
        strength, rel=0.12
    )


def test_posterior_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (0.01, 0.01),
        (0.3, 5.0),
        (3.0, 1.0),
        (2.0, 20.0),
        (15.0, 10.0),
        (300.0, 200.0),
    ]
    shapes_df = create_small_df(spark, shapes, "alpha double, beta double")
    actual = collect_column(
        shapes_df.select(posterior_lower_bound(0.95).alias("low")), "low"
    )
    expected = [
        np.quantile(np.random.default_rng(0).beta(*shape, 100_000), 0.05)
        for shape in shapes
    ]
    assert actual == pytest.approx(expected, abs=0.02)

"""URL filtering by site reputation, estimated from a small set of labelled pages with empirical Bayes.

A site's share of bad pages has a beta prior centred on its registered domain, the domain's on its public suffix,
and the suffix's on the global share. The prior strength at each level is estimated from the variance between
siblings. The estimate for a site with many labels is therefore dominated by its own data, while one with few or
none shrinks towards its parent. Each prior excludes the child's own labels to avoid counting them twice.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm import urls
from starmill.llm.beta import beta_quantile
from starmill.llm.rows import salted_join
from starmill.sources.scratch import materialize

MAX_BAD_SHARE = 0.5
CONFIDENCE = 0.95

# Bounds on prior strength, in pseudo-counts, and the default used when there are no siblings to compare.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1_000.0
DEFAULT_STRENGTH = 2.0


def site_reputation(
    pages: DataFrame,
    labels: DataFrame,
    confidence: float = CONFIDENCE,
    suffixes: Collection[str] = urls.PUBLIC_SUFFIXES,
) -> DataFrame:
    """Estimate the reputation of each ``site`` in either table's ``url`` column from the ``bad`` flag in ``labels``.

    Returns one row per site with the ``labelled`` and ``bad`` page counts, the ``prior``, the posterior
    ``bad_share``, and ``bad_share_low``, the lower credible bound of the beta posterior at the given
    ``confidence``. Null labels are ignored and duplicates are each counted. URLs without a host are grouped
    under an empty site name.
    """
    observations = labels.select("url", "bad").unionByName(
        pages.select("url"), allowMissingColumns=True
    )
    counts = observations.groupBy(
        urls.normalize_host(urls.extract_host("url")).alias("name")
    )
    counts = counts.agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )

    levels = []
    for parent in (
        urls.extract_registered_domain(F.col("name"), suffixes),
        urls.extract_public_suffix(F.col("name"), suffixes),
        F.lit(""),
    ):
        children = materialize(
            counts.select("name", "labelled", "bad", parent.alias("parent")), "level"
        )
        counts = _aggregate_parent_level(children)
        levels.append((children, _prior_strength(counts)))

    posteriors = _add_posterior(
        counts.withColumn("prior", F.lit(0.5)), DEFAULT_STRENGTH
    )
    for children, strength in reversed(levels):
        with_parent = salted_join(
            children,
            posteriors.select(F.col("name").alias("parent"), "alpha", "beta"),
            "parent",
            "name",
        )
        prior = (F.col("alpha") - F.col("bad")) / (
            F.col("alpha") + F.col("beta") - F.col("labelled")
        )
        posteriors = _add_posterior(
            with_parent.select("name", "labelled", "bad", prior.alias("prior")),
            strength,
        )

    mean = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    lower_bound = beta_quantile("alpha", "beta", 1 - confidence)
    site = F.col("name").alias("site")
    return posteriors.select(
        site,
        "labelled",
        "bad",
        "prior",
        mean.alias("bad_share"),
        lower_bound.alias("bad_share_low"),
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Iterable[urls.UrlRule] = (),
    max_bad_share: float = MAX_BAD_SHARE,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, longest matching ``rule``, ``verdict`` and site scores.

    A matching rule determines the verdict. Otherwise ``reputation_verdict`` applies: a page is blocked if its
    site's lower credible bound from :func:`site_reputation` exceeds ``max_bad_share``. Sites exactly at the
    threshold or without a reputation are allowed.

    A null ``url`` or one without ``://`` has an empty host and path. Rows with duplicate or null ids are each
    classified, other columns are not read, and empty input produces empty output.
    """
    host = urls.extract_host("url")
    path = urls.extract_path("url")
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        path.alias("path"),
        urls.normalize_host(host).alias("site"),
    )
    with_reputation = salted_join(
        parsed,
        reputation.select("site", "bad_share", "bad_share_low"),
        "site",
        "page_id",
        "left",
    )
    reputation_verdict = F.when(
        F.col("bad_share_low") > max_bad_share, urls.BLOCK
    ).otherwise(urls.ALLOW)
    return with_reputation.withColumn(
        "fitting", urls.match_longest_rule(F.col("host"), F.col("path"), rules)
    ).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        F.coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        reputation_verdict.alias("reputation_verdict"),
        "bad_share",
        "bad_share_low",
    )


def _aggregate_parent_level(children: DataFrame) -> DataFrame:
    """Roll label counts up to the parent level, including the sums needed by :func:`_prior_strength`."""
    labelled = F.col("labelled").cast("double")
    bad = F.col("bad").cast("double")
    return children.groupBy(F.col("parent").alias("name")).agg(
        F.sum("labelled").alias("labelled"),
        F.sum("bad").alias("bad"),
        F.count_if(labelled > 0).alias("members"),
        F.sum(F.try_divide(bad * bad, labelled)).alias("squared_shares"),
        F.sum(labelled * labelled).alias("squared_sizes"),
    )


def _prior_strength(parent_stats: DataFrame) -> float:
    """Estimate the beta-binomial ``alpha + beta`` by the method of moments: within-child over between-child variance."""
    labelled = F.col("labelled").cast("double")
    bad = F.col("bad").cast("double")
    num_children = F.col("members")
    squared_shares = F.col("squared_shares")
    within_expr = F.try_divide(
        F.sum(bad - squared_shares), F.sum(labelled - num_children)
    )
    excess_sum_squares = F.sum(
        squared_shares - bad * bad / labelled
    ) - within_expr * F.sum(num_children - 1)
    between_expr = F.try_divide(
        excess_sum_squares, F.sum(labelled - F.col("squared_sizes") / labelled)
    )
    within_var, between_var = (
        parent_stats.filter(num_children > 1).agg(within_expr, between_expr).first()
    )
    if not within_var and not between_var:
        return DEFAULT_STRENGTH
    # Round so the estimate does not depend on the order in which partial sums are merged.
    return (
        round(min(max(within_var / between_var, MIN_STRENGTH), MAX_STRENGTH), 3)
        if between_var > 0
        else MAX_STRENGTH
    )


def _add_posterior(level: DataFrame, strength: float) -> DataFrame:
    def posterior_param(prior: Column, count: Column) -> Column:
        return strength * prior + count

    prior, bad = F.col("prior"), F.col("bad")
    return level.withColumns(
        {
            "alpha": posterior_param(prior, bad),
            "beta": posterior_param(1 - prior, F.col("labelled") - bad),
        }
    )

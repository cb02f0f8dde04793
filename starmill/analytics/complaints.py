"""Extract the most frequent complaint terms from each product's negative reviews (rejections)."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.ratings import MIN_REVIEWS, is_rejection
from starmill.operators.cleaning import add_canonical_keys
from starmill.operators.joins import salted_join
from starmill.sources.scratch import materialize

TERMS_PER_PRODUCT = 5

# A complaint term is at least this many times as frequent in rejections as in other reviews.
COMPLAINT_FACTOR = 2


def complaint_terms(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS, k: int = TERMS_PER_PRODUCT
) -> DataFrame:
    """Return the top ``k`` complaint terms for each product with at least ``min_reviews`` ratings.

    A term is a sequence of letters in the headline or body, with ASCII letters lowercased, counted once per review.
    Terms are classified as complaints across all products, while ``in_rejections`` and ``in_others`` are
    per-product review counts. ``place`` ranks by ``in_rejections`` descending, then by term ascending.
    """
    rated = add_canonical_keys(reviews).dropna(subset=["asin", "star_rating"])
    is_negative = is_rejection(F.col("star_rating"))
    count_cols = ("in_rejections", "in_others")
    count_exprs = [
        F.count_if(cond).alias(name)
        for cond, name in zip((is_negative, ~is_negative), count_cols)
    ]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]

    products = materialize(rated.groupBy("asin").agg(*count_exprs), "products")
    product_terms = materialize(
        rated.withColumn("term", F.explode(_distinct_terms()))
        .groupBy("asin", "term")
        .agg(*count_exprs),
        "usage",
    )
    term_totals = product_terms.groupBy("term").agg(
        F.count("*").alias("products"), *sum_exprs
    )
    complaints = term_totals.filter(
        _is_complaint_term(*products.agg(*sum_exprs).first())
    ).select("term", "products")

    eligible_products = products.filter(
        F.col("in_rejections") + F.col("in_others") >= min_reviews
    )
    rejection_terms = product_terms.filter(F.col("in_rejections") > 0)
    product_complaints = salted_join(
        rejection_terms,
        materialize(complaints, "complaints"),
        key="term",
        size="products",
        spread_by="asin",
    )
    rank = F.row_number().over(
        Window.partitionBy("asin").orderBy(F.desc("in_rejections"), "term")
    )
    ranked = product_complaints.select(
        "asin", rank.alias("place"), "term", *count_cols
    ).filter(F.col("place") <= k)
    return ranked.join(eligible_products, "asin", "left_semi")


def _distinct_terms() -> Column:
    text = F.concat_ws(" ", "review_headline", "review_body")
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.regexp_extract_all(lowercased, F.lit(r"\p{L}+"), 0))


def _is_complaint_term(
    total_rejections: int | None, total_others: int | None
) -> Column:
    """Compare a term's frequency in rejections and other reviews, cross-multiplying as decimals to stay exact."""
    in_rejections, in_others = (
        F.col(name).cast("decimal(18, 0)") for name in ("in_rejections", "in_others")
    )
    return in_rejections * (total_others or 0) >= in_others * (
        COMPLAINT_FACTOR * (total_rejections or 0)
    )

"""Find related products by the Jaccard similarity of their reviewer sets.

A full self-join on reviewer would be quadratic in the number of products of the most active reviewer. However, two
products that share three reviewers must share one who is not among the two most active of either (prefix filtering;
Chaudhuri, Ganti and Kaushik, ICDE 2006). Only those reviewers generate candidate pairs, and the most active ones are
then looked up for each candidate. The result is exact: every reviewer is counted.

Candidate pairs dominate the data volume, and most are incidental co-occurrences. Each is therefore encoded as three
integers, and they are aggregated and filtered in a single shuffle before being materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.cleaning import add_canonical_keys
from starmill.operators.joins import add_salt, join_presalted, salted_join
from starmill.sources.scratch import materialize

RELATED_PRODUCTS = 10
MIN_SHARED_REVIEWERS = 3

# Sentinel lower than any numeric reviewer ID.
_NO_REVIEWER_ID = -1


def related_products(
    reviews: DataFrame,
    k: int = RELATED_PRODUCTS,
    min_shared: int = MIN_SHARED_REVIEWERS,
) -> DataFrame:
    """Return each product's top ``k`` related products with at least ``min_shared`` reviewers in common.

    Distinct reviewers are counted whether or not they left a rating. ``overlap`` is the Jaccard similarity:
    ``shared_readers`` divided by the number of reviewers of either product. ``place`` is the rank by descending
    ``overlap``, with ties broken by ascending ``related_asin``.
    """
    products, reviewers, interactions = _prune_interactions(reviews, min_shared)
    products = _with_top_reviewers(products, interactions, min_shared)
    pairs = _promising_pairs(
        _generate_candidate_pairs(products, reviewers, interactions),
        interactions,
        min_shared,
    )
    pairs = _verify_candidate_pairs(pairs, products, interactions, min_shared)

    shared = F.col("shared_readers")
    directed_pairs = (
        F.struct(F.col(src).alias("asin"), F.col(dst).alias("related_asin"))
        for src, dst in ("ab", "ba")
    )
    related = pairs.select(
        F.inline(F.array(*directed_pairs)),
        shared,
        (shared / (F.col("sizes") - shared)).alias("overlap"),
    )
    rank = F.row_number().over(
        Window.partitionBy("asin").orderBy(F.desc("overlap"), "related_asin")
    )
    return related.select(
        "asin", rank.alias("place"), "related_asin", shared, "overlap"
    ).filter(F.col("place") <= k)


def _prune_interactions(
    reviews: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the products, reviewers and product-reviewer interactions that can contribute to a pair.

    Products and reviewers get the numeric IDs ``product`` and ``reader``, with the most active reviewers first.
    Products include their ``asin`` and reviewer count (``readers``); reviewers include their product count
    (``products``).
    """
    interactions = (
        add_canonical_keys(reviews).select("asin", "reviewerID").dropna().distinct()
    )
    interactions = materialize(interactions, "readings")
    surrogate_id = F.monotonically_increasing_id()
    products = (
        interactions.groupBy("asin")
        .agg(F.count("*").alias("readers"))
        .filter(F.col("readers") >= min_shared)
    )
    products = materialize(products.withColumn("product", surrogate_id), "products")

    interactions = salted_join(
        interactions, products, "asin", "readers", spread_by="reviewerID"
    )
    interactions = materialize(interactions.select("product", "reviewerID"), "readings")
    reviewers = (
        interactions.groupBy("reviewerID")
        .agg(F.count("*").alias("products"))
        .filter(F.col("products") > 1)
    )
    reviewers = materialize(
        reviewers.orderBy(F.desc("products"), "reviewerID").withColumn(
            "reader", surrogate_id
        ),
        "readers",
    )

    interactions = salted_join(
        interactions, reviewers, "reviewerID", "products", spread_by="product"
    )
    return (
        products,
        reviewers,
        materialize(interactions.select("product", "reader", "products"), "readings"),
    )


def _with_top_reviewers(
    products: DataFrame, readings: DataFrame, min_shared: int
) -> DataFrame:
    """Add each product's ``min_shared - 1`` most active reviewers as ``busiest``, and their highest ID as ``border``.

    These reviewers alone are too few to qualify a pair.
    """
    rank = F.row_number().over(Window.partitionBy("product").orderBy("reader"))
    top_interactions = readings.withColumn("rank", rank).filter(
        F.col("rank") < min_shared
    )
    top_reviewers = top_interactions.groupBy("product").agg(
        F.collect_list("reader").alias("busiest"), F.max("reader").alias("border")
    )
    return materialize(
        products.join(top_reviewers, "product", "left").fillna(
            {"border": _NO_REVIEWER_ID}
        ),
        "busiest",
    )


def _generate_candidate_pairs(
    products: DataFrame, reviewers: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return product pairs ``a`` and ``b``, with one row per shared reviewer whose ID is above ``border``.

    Pairs are ordered so that ``border``, the higher of the two products' cutoffs, is that of ``b``.
    """
    interactions = salted_join(
        readings,
        products.select("product", "readers", "border"),
        "product",
        "readers",
        "reader",
    )
    interactions = materialize(
        interactions.filter(F.col("reader") > F.col("border")).drop("readers"),
        "proposing",
    )
    product = F.struct("border", "product")
    left = add_salt(
        interactions.select("reader", product.alias("left")),
        reviewers,
        "reader",
        "products",
        "left.product",
    )
    joined = join_presalted(
        left,
        interactions.select("reader", "products", product.alias("right")),
        "reader",
        "products",
    )
    ordered = joined.filter(F.col("left") < F.col("right"))
    return ordered.select(
        F.col("left.product").alias("a"),
        F.col("right.product").alias("b"),
        "right.border",
    )


def _promising_pairs(
    proposals: DataFrame, readings: DataFrame, min_shared: int
) -> DataFrame:
    """Keep the candidate pairs that can still reach ``min_shared`` shared reviewers.

    ``found`` counts the shared reviewers whose ID is at or above the pair's ``border``.
    """
    pair_counts = (
        proposals.repartition("a", "border").groupBy("a", "border", "b").count()
    )
    pairs = _with_interaction_flag(pair_counts, readings, "border").select(
        "a", "b", (F.col("count") + F.col("reads_a")).alias("found")
    )
    max_unchecked = max(min_shared - 2, 0)
    return materialize(
        pairs.filter(F.col("found") + max_unchecked >= min_shared), "pairs"
    )


def _verify_candidate_pairs(
    pairs: DataFrame, products: DataFrame, readings: DataFrame, min_shared: int
) -> DataFrame:
    """Compute exact shared reviewer counts and keep the pairs that reach ``min_shared``.

    Returns the ASINs ``a`` and ``b``, their ``shared_readers`` and the sum of their reviewer counts as ``sizes``.
    """

    def join_product_attributes(
        df: DataFrame, join_key: str, salt_source_col: str
    ) -> DataFrame:
        prefixed = products.withColumnsRenamed(
            {
                name: f"{join_key}_{name}"
                for name in products.columns
                if name != "product"
            }
        )
        return salted_join(
            df,
            prefixed.withColumnRenamed("product", join_key),
            join_key,
            f"{join_key}_readers",
            spread_by=salt_source_col,
        )

    reviewers_below_cutoff = F.explode_outer(
        F.array_remove("b_busiest", F.col("b_border"))
    )
    unchecked = join_product_attributes(pairs, "b", "a").withColumn(
        "busy", reviewers_below_cutoff
    )
    checked = _with_interaction_flag(unchecked, readings, "busy").groupBy(
        "a", "b_asin", "b_readers", "found"
    )
    pair_counts = checked.agg(
        (F.col("found") + F.sum("reads_a")).alias("shared_readers")
    )
    return join_product_attributes(
        pair_counts.filter(F.col("shared_readers") >= min_shared), "a", "b_asin"
    ).select(
        F.col("a_asin").alias("a"),
        F.col("b_asin").alias("b"),
        "shared_readers",
        (F.col("a_readers") + F.col("b_readers")).alias("sizes"),
    )


def _with_interaction_flag(
    pairs: DataFrame, readings: DataFrame, reviewer_col: str
) -> DataFrame:
    """Add ``reads_a``: 1 if the reviewer in ``reviewer_col`` reviewed product ``a``, otherwise 0."""
    lookup = readings.select(
        F.col("product").alias("a"),
        F.col("reader").alias(reviewer_col),
        F.lit(1).alias("reads_a"),
    )
    return pairs.join(lookup, ["a", reviewer_col], "left").fillna({"reads_a": 0})

"""Estimating product quality and reviewer bias with an additive effects model.

The model is ``rating = mean + product effect + reviewer effect``, fitted by least squares with an L2 penalty
on the effects. Given the product effects, each reviewer's effect has a closed form. Substituting it
leaves the symmetric system ``(D - W W') x = b`` over products alone, where ``D`` holds each product's
rating count plus the penalty and ``W`` has one weight per product-reviewer pair. The conjugate gradient
method solves it in about one iteration per digit of precision, without materializing the
product-by-product matrix ``W W'``.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import add_salt, join_presalted, salted_join
from starmill.operators.series import filter_valid_ratings
from starmill.session import shuffle_partitions
from starmill.sources.filesystem import temporary_folder
from starmill.sources.scratch import materialize, get_scratch_root

log = logging.getLogger(__name__)

L2_PENALTY = 5.0

# The solver has converged once an iteration changes no effect by more than roughly this amount.
TOLERANCE = 1e-8
MAX_ITERATIONS = 500

_PAIRS_PER_TASK = 50_000


def bias_adjusted_ratings(
    reviews: DataFrame, penalty: float = L2_PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the ``ratings`` count and ``adjusted_rating`` (global mean plus effect) per product and per reviewer."""
    spark = reviews.sparkSession
    with temporary_folder(spark, get_scratch_root(spark), "effects") as temp_dir:
        rating_aggs = (
            F.count("*").alias("ratings"),
            F.sum("star_rating").alias("rating_sum"),
        )
        pairs = (
            filter_valid_ratings(reviews, "asin", "reviewerID")
            .groupBy("asin", "reviewerID")
            .agg(*rating_aggs)
        )
        pairs = materialize(pairs, "pairs", temp_dir.path)
        pair_count, mean = pairs.agg(
            F.count("*"), F.try_divide(F.sum("rating_sum"), F.sum("ratings"))
        ).first()
        mean = F.lit(mean).cast("double")

        centered_sum = F.col("rating_sum") - mean * F.col("ratings")
        links = _build_weighted_edges(
            pairs.withColumn("excess", centered_sum), penalty, temp_dir.path
        )
        products = materialize(
            _build_product_equations(links, penalty), "products", temp_dir.path
        )
        with _coupling_operator(
            links, products, math.ceil(pair_count / _PAIRS_PER_TASK)
        ) as matvec:
            solution = _solve_conjugate_gradient(
                products, matvec, tolerance, temp_dir.path
            )

        with_effects = salted_join(
            links,
            solution.select("asin", "degree", "effect"),
            "asin",
            "degree",
            "reviewerID",
        )
        residual_sum = F.sum(F.col("excess") - F.col("ratings") * F.col("effect"))
        reviewers = with_effects.groupBy("reviewerID").agg(
            F.sum("ratings").alias("ratings"),
            (residual_sum / (F.sum("ratings") + penalty)).alias("effect"),
        )
        adjusted_dfs = [
            df.select(
                F.lit(kind).alias("kind"),
                F.col(key).alias("entity_id"),
                "ratings",
                (mean + F.col("effect")).alias("adjusted_rating"),
            )
            for kind, key, df in (
                ("product", "asin", solution),
                ("reviewer", "reviewerID", reviewers),
            )
        ]
        return materialize(
            adjusted_dfs[0].unionByName(adjusted_dfs[1]), "adjusted-ratings"
        )


def _build_weighted_edges(
    pairs: DataFrame, penalty: float, scratch_dir: str
) -> DataFrame:
    """Build the entries of ``W``, each with the part of its ``excess`` explained by a reviewer-only model."""
    reviewers = pairs.groupBy("reviewerID").agg(
        F.count("*").alias("products"),
        (F.sum("ratings") + penalty).alias("stiffness"),
        F.sum("excess").alias("reviewer_excess"),
    )
    # Each iteration sorts and groups by reviewer, which is cheaper on a numeric surrogate key than on a string.
    reviewers = materialize(
        reviewers.withColumn("reviewer", F.monotonically_increasing_id()),
        "reviewers",
        scratch_dir,
    )
    salted = add_salt(pairs, reviewers, "reviewerID", "products", spread_by="asin")
    links = join_presalted(
        salted.withColumn("reviewer_slice", F.col("slice")),
        reviewers,
        "reviewerID",
        "products",
    )
    weighted_links = links.select(
        "asin",
        "reviewerID",
        "reviewer",
        "reviewer_slice",
        "ratings",
        "excess",
        (F.col("ratings") / F.sqrt("stiffness")).alias("weight"),
        (F.col("ratings") * F.col("reviewer_excess") / F.col("stiffness")).alias(
            "explained"
        ),
        (F.col("products") > 1).alias("shared"),
    )
    return materialize(weighted_links, "links", scratch_dir)


def _build_product_equations(links: DataFrame, penalty: float) -> DataFrame:
    """Compute each product's right-hand side (the initial ``residual``) and ``diagonal`` entry.

    Most reviewers rate a single product and so contribute only to the diagonal. They are pre-aggregated into
    ``own`` here, so the solver iterations can skip them.
    """
    regularized_count = F.sum("ratings") + penalty
    squared_weight = F.col("weight") ** 2
    return links.groupBy("asin").agg(
        F.sum("ratings").alias("ratings"),
        F.count("*").alias("degree"),
        F.sum(F.col("excess") - F.col("explained")).alias("residual"),
        (regularized_count - F.sum(squared_weight)).alias("diagonal"),
        (
            regularized_count
            - F.sum(F.when(F.col("shared"), 0.0).otherwise(squared_weight))
        ).alias("own"),
    )


@contextmanager
def _coupling_operator(
    links: DataFrame, products: DataFrame, tasks: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that multiplies the per-product ``step`` vector by ``W W'`` to produce ``coupled``.

    The links are cached twice, partitioned and sorted by product and by reviewer, so that each iteration
    shuffles only vectors and partial sums.
    """
    tasks = max(1, min(tasks, shuffle_partitions(links.sparkSession)))
    shared_links = links.filter("shared")
    salted_by_key = {
        "asin": add_salt(
            shared_links, products, "asin", "degree", spread_by="reviewer"
        ),
        "reviewer": shared_links.withColumnRenamed("reviewer_slice", "slice"),
    }
    by_product, by_reviewer = (
        df.select("asin", "reviewer", "slice", "weight")
        .repartition(tasks, key, "slice")
        .sortWithinPartitions(key, "slice")
        .persist()
        for key, df in salted_by_key.items()
    )
    reviewer_aggs = (
        F.count("*").alias("products"),
        F.sum(F.col("weight") * F.col("step")).alias("gathered"),
    )
    product_agg = F.sum(F.col("weight") * F.col("gathered")).alias("coupled")

    def matvec(vector: DataFrame) -> DataFrame:
        steps = vector.select("asin", "degree", "step")
        sums = (
            join_presalted(by_product, steps, "asin", "degree")
            .groupBy("reviewer")
            .agg(*reviewer_aggs)
        )
        return (
            join_presalted(by_reviewer.hint("merge"), sums, "reviewer", "products")
            .groupBy("asin")
            .agg(product_agg)
        )

    try:
        yield matvec
    finally:
        by_product.unpersist()
        by_reviewer.unpersist()


def _solve_conjugate_gradient(
    products: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    scratch_dir: str,
) -> DataFrame:
    """Solve for each product's ``effect`` using the Jacobi-preconditioned conjugate gradient method.

    The Chronopoulos-Gear variant needs only one materialized table and one aggregation over it per iteration.
    """
    residual = F.col("residual")
    step = F.col("step")
    matrix_step = F.col("image")
    state = products.withColumns(
        dict.fromkeys(("effect", "direction", "direction_image"), F.lit(0.0))
    )
    matrix_step_expr = F.col("own") * step - F.coalesce("coupled", F.lit(0.0))
    iteration_aggs = (
        F.sum(residual * step),
        F.sum(matrix_step * step),
        F.max(F.abs(step)),
    )
    alpha, prev_rho = 1.0, math.inf
    for iteration in range(1, MAX_ITERATIONS + 1):
        state = state.withColumn("step", residual / F.col("diagonal"))
        state = state.join(matvec(state).hint("merge"), "asin", "left").withColumn(
            "image", matrix_step_expr
        )
        state = materialize(state.drop("coupled"), f"pass-{iteration}", scratch_dir)
        rho, curvature, max_step = state.agg(*iteration_aggs).first()
        if not rho:
            return state
        beta = rho / prev_rho
        alpha = rho / (curvature - beta * rho / alpha)
        prev_rho = rho
        direction = step + beta * F.col("direction")
        matrix_direction = matrix_step + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": matrix_direction,
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * matrix_direction,
            }
        )
        if max_step <= tolerance:
            log.info("effects settled after %d passes", iteration)
            return state
    raise ArithmeticError(
        f"the effects did not settle to {tolerance} in {MAX_ITERATIONS} passes"
    )

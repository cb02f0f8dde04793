"""Product families: connected components of products linked by shared parent ids.

Each product's smallest parent id is its work key. Only products with multiple parents create edges between
works, so the graph to traverse is much smaller than the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.cleaning import add_canonical_keys
from starmill.operators.components import connected_components
from starmill.operators.joins import add_salt, join_presalted, salted_join
from starmill.operators.marts import aggregate_ratings
from starmill.sources.scratch import materialize


def product_families(reviews: DataFrame) -> DataFrame:
    """Return each product with its family's id (the smallest ``asin``), size, rating count and mean rating."""
    editions = aggregate_ratings(
        add_canonical_keys(reviews).filter(F.col("asin").isNotNull()),
        ["asin", "product_parent"],
    )
    editions = materialize(
        editions.select("asin", "product_parent", "ratings", "rating_sum"), "editions"
    )
    products = materialize(_assign_work_keys(editions), "products")
    components = connected_components(_build_work_edges(editions, products))
    works = materialize(_aggregate_works(products, components), "works")

    salted_products = add_salt(
        products.select("asin", "work"),
        works,
        key="work",
        size="products",
        spread_by="asin",
    )
    enriched = join_presalted(
        salted_products, _with_family_metrics(works), key="work", size="products"
    )
    return enriched.select(
        "asin", "family_id", "family_products", "family_ratings", "family_mean"
    )


def _parent_work_key() -> Column:
    return F.concat(F.lit("parent:"), "product_parent")


def _rating_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("ratings", "rating_sum")]


def _assign_work_keys(editions: DataFrame) -> DataFrame:
    """Return one row per product. Products without a parent get their own work key, prefixed to avoid collisions."""
    return editions.groupBy("asin").agg(
        F.coalesce(
            F.min(_parent_work_key()), F.concat(F.lit("product:"), "asin")
        ).alias("work"),
        F.count("product_parent").alias("parents"),
        *_rating_sums(),
    )


def _build_work_edges(editions: DataFrame, products: DataFrame) -> DataFrame:
    multi_parent_products = products.filter(F.col("parents") > 1).select(
        "asin", "work", "parents"
    )
    edges = salted_join(
        editions,
        multi_parent_products,
        key="asin",
        size="parents",
        spread_by="product_parent",
    )
    return edges.select(F.col("work").alias("left"), _parent_work_key().alias("right"))


def _aggregate_works(products: DataFrame, components: DataFrame) -> DataFrame:
    return (
        products.groupBy("work")
        .agg(
            F.min("asin").alias("first_product"),
            F.count("*").alias("products"),
            *_rating_sums(),
        )
        .join(components.withColumnRenamed("node", "work"), "work", "left")
        .withColumn("component", F.coalesce("component", "work"))
    )


def _with_family_metrics(works: DataFrame) -> DataFrame:
    families = works.groupBy("component").agg(
        F.count("*").alias("works"),
        F.min("first_product").alias("family_id"),
        F.sum("products").alias("family_products"),
        F.sum("ratings").alias("family_ratings"),
        F.try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("family_mean"),
    )
    members = works.select("work", "products", "component")
    return salted_join(
        members, families, key="component", size="works", spread_by="work"
    )

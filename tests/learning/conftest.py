"""Review fixtures for the model tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.learning import DEFAULT_CUTOFF
from starmill.sources.parquet import read_reviews
from tests.helpers import sample_data_dir


@pytest.fixture(scope="package")
def many_reviews(spark: SparkSession) -> DataFrame:
    """Load a review dataset large enough to measure holdout accuracy."""
    return read_reviews(spark, sample_data_dir("sf0.1"))


@pytest.fixture(scope="package")
def two_futures(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return the reviews and a copy in which ratings on or after the cutoff are inverted and duplicated."""
    reviews_df = read_reviews(spark, sample_data_dir("sf0.01"))
    is_holdout = F.coalesce(F.col("review_date") >= DEFAULT_CUTOFF, F.lit(False))
    inverted_df = reviews_df.filter(is_holdout).withColumn(
        "star_rating", 6 - F.col("star_rating")
    )
    return reviews_df, reviews_df.filter(~is_holdout).union(inverted_df).union(
        inverted_df
    )

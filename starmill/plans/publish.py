"""Publish the title mart to a relational table for BI tools."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.marts import title_metrics
from starmill.operators.sampling import draw_sample
from starmill.sources.jdbc import RelationalTable, publish_jdbc, read_jdbc
from starmill.sources.scratch import materialize

log = logging.getLogger(__name__)

JDBC_CONF_PREFIX = "spark.starmill.jdbc"

# Length and precision limits of the target columns.
ID_LENGTH = 12
TITLE_LENGTH = 40
NUMERIC_COLUMN_TYPES = {
    "total_reviews": "DECIMAL(10,0)",
    "avg_rating": "DECIMAL(3,2)",
    "avg_helpful_votes": "DECIMAL(5,2)",
}

# These databases measure string length in UTF-16 code units, and one character can take two.
_UTF16_DATABASES = ("jdbc:derby:", "jdbc:h2:", "jdbc:hsqldb:")
_SAMPLED_KEYS_PER_RANGE = 20


class PublishResult(NamedTuple):
    """The table as read back from the database, and the title mart rows that did not fit its schema."""

    published: DataFrame
    set_aside: DataFrame


def connection_properties(spark: SparkSession) -> dict[str, str]:
    """Read ``spark.starmill.jdbc.property.<name>`` from the session config, keeping passwords off command lines."""
    prefix = f"{JDBC_CONF_PREFIX}.property."
    return {
        name.removeprefix(prefix): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(prefix)
    }


def title_table(
    url: str, name: str, properties: Mapping[str, str] | None = None
) -> RelationalTable:
    """Return the target table definition for the database at ``url``."""
    title_width = 2 * TITLE_LENGTH if url.startswith(_UTF16_DATABASES) else TITLE_LENGTH
    string_column_types = {
        "product_id": f"VARCHAR({ID_LENGTH})",
        "product_title": f"VARCHAR({title_width})",
    }
    return RelationalTable(
        url,
        name,
        string_column_types | NUMERIC_COLUMN_TYPES,
        "product_id",
        properties or {},
    )


def publish_titles(reviews: DataFrame, table: RelationalTable) -> PublishResult:
    """Overwrite ``table`` with the title mart computed from ``reviews``.

    Titles are truncated to the column width. Products whose ID or metrics don't fit the target schema are
    returned separately so that they cannot fail the load.
    """
    titles_df = materialize(
        title_metrics(reviews.filter(F.col("product_id").isNotNull())), "titles"
    )
    numeric_casts = {
        name: F.col(name).try_cast(sql_type)
        for name, sql_type in NUMERIC_COLUMN_TYPES.items()
    }
    is_valid = F.col("product_id").rlike(rf"\A[A-Za-z0-9]{{1,{ID_LENGTH}}}\z")
    for name, cast_value in numeric_casts.items():
        is_valid &= F.col(name).isNull() | cast_value.isNotNull()

    truncated_title = F.substring("product_title", 1, TITLE_LENGTH)
    valid_df = titles_df.filter(is_valid).withColumns(
        {"product_title": truncated_title, **numeric_casts}
    )
    publish_jdbc(valid_df, table)
    log.info("published the title mart as %s", table.name)
    published_df = read_jdbc(
        reviews.sparkSession, table, _compute_range_boundaries(valid_df, table)
    )
    return PublishResult(published_df, titles_df.filter(~is_valid))


def _compute_range_boundaries(df: DataFrame, table: RelationalTable) -> list[str]:
    """Return key boundaries that split the rows into similarly sized partitions, one per JDBC connection."""
    sample_df = draw_sample(
        df.select(table.key), table.key, _SAMPLED_KEYS_PER_RANGE * table.connections
    )
    return sorted(row[0] for row in sample_df.collect())[
        _SAMPLED_KEYS_PER_RANGE::_SAMPLED_KEYS_PER_RANGE
    ]

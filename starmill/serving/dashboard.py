"""Queries that build complete dashboard pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.ratings import MIN_REVIEWS
from starmill.operators.drift import union_all
from starmill.operators.marts import MARTS, GoldMarts
from starmill.operators.numbering import rank_top_k
from starmill.serving import products
from starmill.serving.indicators import global_kpis

PAGE_SIZE = 100

_COUNT_KPIS = ("products", "reviews", "monthly", "reviewers")


def build_overview_page(
    marts: GoldMarts,
    min_reviews: int = MIN_REVIEWS,
    top_rejected: int = products.TOP_REJECTED,
    most_reviewed: int = products.MOST_REVIEWED,
    asin: str | None = None,
) -> DataFrame:
    """Build the ``kpi``, ``rejected``, ``popular`` and ``trend`` panels as rows of place, label, amount and score.

    The trend panel shows ``asin``, which defaults to the most reviewed product. Arguments enter the query plan
    as literals and are never interpolated into SQL.
    """
    popular_df = products.most_reviewed_products(marts.products, most_reviewed)
    if asin is None:
        top_product = products.most_reviewed_products(marts.products, 1).first()
        asin = top_product.asin if top_product else None

    kpi_rows = [
        _panel_columns("kpi", F.lit(i), F.lit(name), F.col(name))
        for i, name in enumerate(_COUNT_KPIS, 1)
    ]
    kpi_rows.append(
        _panel_columns(
            "kpi", F.lit(len(kpi_rows) + 1), F.lit("rating"), score=F.col("rating")
        )
    )
    ranking_columns = (F.col("place"), F.col("asin"), F.col("total_reviews"))
    trend_columns = map(
        F.col, ("point_no", "periodo", "monthly_reviews", "monthly_avg_rating")
    )
    return union_all(
        global_kpis(marts).select(
            F.inline(F.array(*(F.struct(*columns) for columns in kpi_rows)))
        ),
        products.top_rejected_products(
            marts.products, min_reviews, top_rejected
        ).select(
            *_panel_columns("rejected", *ranking_columns, F.col("rejection_rate_pct"))
        ),
        popular_df.select(*_panel_columns("popular", *ranking_columns)),
        products.monthly_trends(marts.monthly, [asin]).select(
            *_panel_columns("trend", *trend_columns)
        ),
    )


def _panel_columns(
    panel: str,
    position: Column,
    label: Column,
    amount: Column | None = None,
    score: Column | None = None,
) -> list[Column]:
    return [
        F.lit(panel).alias("panel"),
        position.alias("place"),
        label.alias("label"),
        F.lit(amount).cast("long").alias("amount"),
        F.lit(score).cast("double").alias("score"),
    ]


def preview_mart(
    marts: GoldMarts, name: str, rows: int = PAGE_SIZE, page: int = 1
) -> DataFrame:
    """Return one page of a mart in key order, with the row number ``place`` followed by all mart columns.

    Raises ``ValueError`` if ``name`` is not one of the three marts.
    """
    for mart, df in marts.by_mart().items():
        if mart.name == name:
            ranked_df = rank_top_k(
                df, [F.asc_nulls_last(column) for column in mart.key], page * rows
            )
            return ranked_df.filter(F.col("place") > (page - 1) * rows)
    raise ValueError(f"{name!r} is not one of {', '.join(mart.name for mart in MARTS)}")

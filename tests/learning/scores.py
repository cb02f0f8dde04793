"""Reference implementations of model evaluation metrics in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive example scores higher than a negative one."""
    labels = labels.astype(bool)
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def root_mean_square(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def unexplained_variance_ratio(reviewers_pdf: pd.DataFrame) -> float:
    """Compute the ratio of within-segment to total sum of squares on standardized reviewer features."""
    features_pdf = pd.DataFrame(
        {"activity": np.log(reviewers_pdf.ratings), "rating": reviewers_pdf.mean_rating}
    )
    features_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    residuals_pdf = features_pdf - features_pdf.groupby(
        reviewers_pdf.segment
    ).transform("mean")
    return (residuals_pdf**2).sum().sum() / (features_pdf**2).sum().sum()

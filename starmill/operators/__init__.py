"""DataFrame transforms: cleaning, mart aggregations, and helpers for avoiding data skew."""

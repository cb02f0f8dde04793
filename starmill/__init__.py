"""Product-review analytics on PySpark.

Reviews move through three layers: Bronze (raw), Silver (typed) and Gold (the product, monthly and
reviewer marts). Rankings, data quality checks, analyses and models are built on those layers.
"""

__version__ = "0.1.0"

"""Machine learning models trained on the reviews.

Predictive models train only on rows dated before their cutoff, so that later rows can serve as a test set.
"""

import datetime as dt

DEFAULT_CUTOFF = dt.date(2023, 1, 1)

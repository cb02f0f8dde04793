"""Product, reviewer and time series analyses that go beyond the marts.

Each analysis aggregates reviews by product, month or reviewer before joining or applying a window function,
so a product's window partition contains monthly aggregates rather than individual reviews.
"""

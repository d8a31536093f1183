"""Machine learning models. Features are Spark aggregations and training uses Spark ML, always on the full dataset.

Models that take a cutoff day filter out all later data first, so they can be backtested without leakage.
"""

"""Loyalty-card analytics on Apache Spark: scores, segments, campaigns, coupons and baskets."""

__version__ = "0.1.0"

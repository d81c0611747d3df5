"""Spark-native analytics for short-term-rental pricing.

The package turns raw monthly listing scrapes and guest reviews into a
listing-month panel, fits and explains log-price models with Spark ML, and
answers explorer, evaluation and comparable-listing questions. Every job is a
DataFrame-in, DataFrame-out function; the ``run_*`` helpers in ``plans`` read
the tables from a folder and hand them to those functions.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

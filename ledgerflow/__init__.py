"""Spark-native analytics for company financial statements.

Statement replies and topic messages are decoded into typed income, balance-sheet and
cash-flow tables, summarised into annual reports enriched with market profiles, combined
into a quarterly master table with growth, margin, leverage and volatility features, and
used to forecast next-quarter revenue, net income and EPS across all companies at once.
"""

__all__ = ["schemas"]

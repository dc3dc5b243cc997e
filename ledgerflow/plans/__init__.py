"""Runnable queries and jobs: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the landed tables as Parquet datasets (``market_messages``,
``statement_replies``, ``companies``, ``profile_replies``, ``price_ticks``,
``analyst_estimates``, ``model_replies``). Jobs that write output put it under the session's
``spark.checkpoint.dir`` in a new folder per run.
"""

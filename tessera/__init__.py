"""tessera: account, card, market-data and modelling workloads as Spark DataFrame jobs.

Every job is a plain function from DataFrames (or a session plus a data folder) to a
DataFrame, so batch runs, streams and tests share one implementation.
"""

__all__ = ["session"]

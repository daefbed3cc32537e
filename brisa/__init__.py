"""brisa: DataFrame jobs for file ingestion, text and incident analytics, device
message streams, statistics, nearest-neighbour models and roster scoring on Spark.

Every job is a function from DataFrames (or a table folder) to a DataFrame, so it
runs unchanged on a laptop session and on a cluster.
"""

__all__ = ["session", "sources", "sinks", "functions", "operators", "plans", "streaming"]

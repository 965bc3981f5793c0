"""spokeline: bike-share analytics, table history, text enrichment and document search on Spark.

Every job is a function from DataFrames (or a SparkSession and a folder of Parquet tables) to a
DataFrame, written with the DataFrame API so Catalyst plans, prunes and pushes down the work.
"""

__all__ = ["session", "tables"]

"""envseries: environmental and public-health time series on Spark.

The package turns landed JSON replies from weather, influenza and air-quality
feeds into typed tables, finds missing days and weeks per key, upserts batches
into partitioned Parquet, rolls the data up by day and ISO week, joins the
feeds and reports data-quality violations.  Every operator is a function from
DataFrames to a DataFrame that handles all keys at once.
"""

__version__ = "0.1.0"

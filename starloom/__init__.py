"""starloom: dimensional modelling and reporting for restaurant listings on Spark.

The library stages listing rows, builds dimensions with dense surrogate keys and a
fact table that refers to them, publishes both as Parquet tables and answers
grouped, ranked, quality, history and streaming questions over them.  Every job is
a DataFrame plan; no step pulls a table through the Spark driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

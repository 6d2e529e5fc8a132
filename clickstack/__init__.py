"""clickstack: behaviour reports, sales analysis, word counts and message streams on Apache Spark.

Every job is a plan over DataFrames: readers return DataFrames, transforms are
built-in Column expressions, aggregations and joins, and writers run the
action.  Nothing pulls table rows through the Python driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

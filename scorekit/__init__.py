"""Feature preparation, model fitting, scoring and evaluation on Spark DataFrames."""

__version__ = "0.1.0"

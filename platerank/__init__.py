"""Weekly restaurant rankings on Apache Spark, from search responses to recommendations."""

__version__ = "0.1.0"

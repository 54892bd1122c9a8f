"""DataFrame-in, DataFrame-out operators over MLlib and Spark SQL."""

"""heliofeat: feature engineering, statistics, similarity search and models for a
pyranometer network's tables, built on Spark DataFrames, MLlib and Structured
Streaming."""

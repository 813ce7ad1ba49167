"""kelvinflow: weather observation ingestion, cleaning and analytics on Apache Spark.

The library turns polled weather-feed responses into topic messages, lands them
as raw CSV rows, cleans and deduplicates them, loads them into a curated table
partitioned by place and feed, and answers analytical questions over the
result.  Every step is a DataFrame transform or a Structured Streaming query.
"""

__version__ = "0.1.0"

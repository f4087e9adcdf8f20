"""clicklens: clickstream analytics on Spark.

From a log of shop actions (visitor, item, category, behaviour, time) it
computes the most viewed items per sliding hour, page views per hour and
unique visitors per hour, exactly or with one-hash Bloom-style bitmaps, over
batch tables and event-time streams. Every job is a plan of built-in
DataFrame, Spark SQL and Structured Streaming operators.
"""

__version__ = "0.1.0"

"""clickscope: clickstream and advertising analytics on Spark DataFrames.

Batch jobs summarise and sample user sessions, rank categories and regional
products, measure page-to-page conversion and report site, device and keyword
traffic.  Streaming jobs keep click-fraud blacklists, running ad totals,
per-province rankings and windowed trends.  Everything is expressed with the
DataFrame API so Catalyst plans it and Tungsten runs it on the executors.
"""

__all__ = ["config", "sources", "functions", "operators", "plans", "streaming"]

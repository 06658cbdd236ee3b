"""encore: music-catalog event analytics on Spark.

Catalog feed responses are flattened into track events, messages from the
event topic are parsed and loaded into a warehouse table, a three-class
popularity model is trained and served with MLlib, and dashboard and
monitoring queries run over the resulting tables.  Every job is expressed
with DataFrames, Spark SQL and Structured Streaming so that it scales out
with the cluster.
"""

__version__ = "0.1.0"

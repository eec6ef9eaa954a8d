"""Spark-native analytics for streams and archives of short JSON posts.

The package collects a post stream into a JSON-lines archive, explores the
archive with SQL, clusters post texts with k-means over hashed character
bigrams, scores live streams with a saved model, relays records to and from
message topics and keeps keyed tables up to date. Every operator is a
DataFrame, Structured Streaming or ``pyspark.ml`` transformation, so the work
is partitioned, shuffled and optimised by Spark.

Layout:

* ``poststream.sources``   – reading tables, archives, topics and keyed tables
* ``poststream.functions`` – column expressions (bigrams, hashing, JSON)
* ``poststream.operators`` – batch operators over DataFrames
* ``poststream.streaming`` – Structured Streaming jobs and sinks
* ``poststream.plans``     – named jobs that read a folder of tables
"""

__version__ = "0.1.0"

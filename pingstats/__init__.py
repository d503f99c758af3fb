"""pingstats: ingest and audit mobile-device location feeds ("pings") on Spark.

Operators are lazy DataFrame -> DataFrame functions (``pingstats.operators``);
``pingstats.sources`` reads and writes the CSV feed and the day-partitioned Parquet
store; ``pingstats.plans`` holds whole jobs; ``pingstats.streaming`` keeps reports
up to date over a stream of pings.
"""

__version__ = "0.1.0"

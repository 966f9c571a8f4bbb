"""kirana: sales analytics on Spark.

Batch and streaming jobs over an e-commerce star schema (orders, customers,
products) and its keyed sale-event log: profiling and data-quality checks,
star joins, per-customer revenue, monetization reports, event publishing,
stream consumers with exactly-once sinks, replay, reconciliation between the
batch, stream and database answers, and message-encoding jobs.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions so Catalyst can prune, push down and plan it.  ``kirana.plans``
binds the operators to a folder of Parquet tables.
"""

__version__ = "0.1.0"

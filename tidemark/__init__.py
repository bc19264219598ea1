"""tidemark: change-data-capture pipelines as Spark DataFrame jobs.

The library turns captured change streams (Canal flat messages, Debezium
events, changelog-JSON history records and table exports) into typed
changelogs, keyed upsert records, history records and derived tables.  Every
operator is a ``DataFrame -> DataFrame`` transformation built from Spark's
built-in expressions, so the same code runs in batch and in Structured
Streaming and keeps its work inside the JVM.
"""

__version__ = "0.1.0"

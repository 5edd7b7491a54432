"""logflow: batch and streaming access-log analytics on Spark.

The package is a set of DataFrame -> DataFrame building blocks and the jobs
assembled from them:

* ``sources``   - readers for tables, watched folders, message logs and JDBC.
* ``functions`` - column expressions (access-line parsing, tokens, addresses,
                  vectors, byte codecs) that stay inside Spark's codegen.
* ``operators`` - relational operators built from those expressions: range
                  enrichment, deduplication, top-k, keyed-table maintenance,
                  offsets, models.
* ``streaming`` - Structured Streaming jobs and replay-safe sinks.
* ``plans``     - the named jobs a user runs against a folder of tables.
"""

__version__ = "0.1.0"

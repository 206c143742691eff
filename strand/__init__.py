"""strand: message-feed and wide-column-table analytics on Spark DataFrames.

Sub-packages:

- ``functions``: column expressions (UTF-8 repair, Java-style splitting, case-insensitive
  contains, strict integer parsing, interval starts, dense global row numbers).
- ``sources``: the message envelope, topic readers (Parquet folders or Kafka) and sinks.
- ``operators``: batch operators over cells, catalogs, consumer groups and messages.
- ``streaming``: Structured Streaming jobs with checkpointed, retry-safe sinks.
- ``plans``: ready-made jobs that take a folder of input tables and return a DataFrame.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]

"""landfall: incremental, validated landing-zone processing on Spark.

Nested order documents and flat account records arrive as text lines in a
stage.  The library lands them into raw tables, captures row changes, splits
documents into typed clean tables with a change-aware merge, routes rows that
break business rules to a dead-letter table, and keeps a type 2 slowly
changing dimension of accounts.  Everything is expressed with DataFrames,
Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"

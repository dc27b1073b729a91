"""orderlake: a Spark-native batch and streaming ETL for marketplace order data.

The library reads the nine raw marketplace sources (customers, orders, order
items, payments, reviews, products, sellers, the category translation and the
zip-code geolocation list), cleans them, builds a star schema (three
dimensions around an item-grain fact), computes revenue, category, delivery and
review metrics, publishes them as CSV folders and catalog tables, and profiles
the sources for a run report.

Every step is a plain function from DataFrames to DataFrames built from
``pyspark.sql.functions``, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation; nothing passes through the Spark
driver except one-row verdicts.

Sub-packages:

* ``sources``   - loading the sources with their file order, CSV reading,
                  type inference and schema checks
* ``functions`` - column expressions (timestamp parsing, item totals, months,
                  elapsed days)
* ``operators`` - deduplication, joins and profiling building blocks
* ``plans``     - the table-level jobs: dimensions, fact, metrics, audits,
                  report and the full and incremental runs
* ``sinks``     - CSV folders, catalog tables, partitioned exports, report text
* ``streaming`` - Structured Streaming versions of the fact and metrics
"""

__all__ = ["config", "sources", "functions", "operators", "plans", "sinks", "streaming"]

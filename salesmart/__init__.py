"""salesmart: a restaurant sales warehouse on Apache Spark.

The package loads a menu, order headers and order lines into validated tables,
denormalizes them into one sales fact table, keeps that table current through
batch and streaming ingest, and answers the business questions of the sales
team (ingredient shares, busy hours, seasonal best-sellers, revenue, basket
analysis) as Spark DataFrame plans.

Layout:

* ``functions``  - column expressions (time parsing, seasons, money, text).
* ``operators``  - reusable DataFrame building blocks (key checks, dense ids,
  file positions, size-checked broadcast, graph and itemset algorithms).
* ``plans``      - the domain logic as pure ``DataFrame -> DataFrame`` functions.
* ``sources``    - table readers, CSV dialects and the warehouse layout.
* ``streaming``  - Structured Streaming versions of the ingest jobs.
* ``jobs``       - runnable jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

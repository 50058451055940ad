"""ludex: cleaning, loading and reporting on player and game-score data with Spark.

The package turns raw CSV drops of players and game scores into typed, keyed
stores and reports over them.  Every step is a Spark DataFrame transformation
(``DataFrame -> DataFrame`` or ``Column -> Column``) so that Catalyst can push
filters into scans, prune columns and pick join strategies; nothing collects a
table on the driver.

Sub-packages:

* ``functions`` - column expressions: missing-value tokens, white space, number
  and date parsing, case- and accent-blind grouping.
* ``sources`` - parquet feeds and stores, CSV drop folders, JDBC tables.
* ``operators`` - deduplication in file order, cleaning, conforming, upserts and
  integrity checks.
* ``plans`` - report sections, analytics and whole load runs.
* ``streaming`` - the same jobs driven by files arriving over time.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

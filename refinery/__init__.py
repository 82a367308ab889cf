"""refinery: DataFrame operators and jobs for ETL, cleansing and data quality on Spark.

Subpackages:

* ``functions``  - Column expressions (text, money, dates, recoding).
* ``operators``  - DataFrame operators (rules, cleansing, quality checks,
  joins, aggregates, windows, profiling, word counts, landed CSV parsing).
* ``sources``    - files, catalog tables, JDBC and the archive step.
* ``streaming``  - Structured Streaming ingestion of arriving files.
* ``plans``      - end-to-end jobs composed from the operators.

Everything is expressed with built-in Spark SQL expressions so Catalyst can
prune, push down and fuse the work; nothing collects rows to the driver.
"""

__version__ = "0.1.0"

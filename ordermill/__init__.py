"""ordermill: bronze, silver and gold processing of raw shop order exports on Spark.

The package is organised as

* ``functions`` - column expressions (whitespace stripping, missing-value tokens,
  date parsing, rounding, amount parsing);
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (header
  normalisation, type inference, deduplication, status-gated amounts, ...);
* ``sources`` - readers and writers (export CSV files, stored tables);
* ``plans`` - the layer jobs and the reports built on them, each a function of
  ``(spark, tables_dir)`` that returns a DataFrame;
* ``streaming`` - Structured Streaming versions of the landing and KPI jobs.
"""

__version__ = "0.1.0"

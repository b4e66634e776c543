"""ledgerline: retail, text and clustering analytics as Spark jobs.

Subpackages:

* ``sources``   - readers for the CSV exports, text corpora and Parquet tables;
* ``functions`` - column expressions (revenue, tokens, bracket depth, factors);
* ``operators`` - DataFrame-in, DataFrame-out building blocks;
* ``plans``     - the named analyses, each a function of (spark, tables_dir);
* ``streaming`` - Structured Streaming jobs over the order feed and report batches.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

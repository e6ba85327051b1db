"""quarry: batch data mining on Spark DataFrames.

Text and log analytics, frequent-itemset mining, graph analytics and
machine learning, written as plain functions from DataFrames to
DataFrames on top of Spark SQL and MLlib.

Layout:

* ``quarry.sources``   -- readers and writers for the raw tables and for
  the plain-text formats (lines, key/value files, adjacency lists, ...).
* ``quarry.functions`` -- column expressions: tokenizers, log-line parsing,
  basket parsing.
* ``quarry.operators`` -- reusable DataFrame operators (word counts,
  pair counting, triangles, PageRank, gradient descent, ...).
* ``quarry.plans``     -- named jobs over a folder of tables; each takes
  ``(spark, tables_dir)`` and returns a DataFrame.
* ``quarry.streaming`` -- Structured Streaming versions of the running
  counts and the ratings upsert.
"""

__version__ = "0.1.0"

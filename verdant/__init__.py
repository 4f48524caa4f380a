"""verdant: word counting, web-page classification and recommendation on Spark.

The package is organised by layer:

* ``sources``   -- readers and writers for the delimited and text inputs;
* ``functions`` -- column expressions shared by several operators;
* ``operators`` -- DataFrame-to-DataFrame building blocks (tokenising,
  feature preparation, metrics, SGD, trees, ALS);
* ``plans``     -- the named queries, each a function of
  ``(spark, tables_dir)`` returning a DataFrame;
* ``streaming`` -- Structured Streaming word counts and line ingestion.
"""

__version__ = "0.1.0"

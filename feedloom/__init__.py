"""feedloom: flatten nested JSON feeds and run batch and streaming analytics on Spark.

The package is organised by role:

* ``sources``   readers for JSON Lines, whole-file JSON, delimited text and ORC
* ``operators`` DataFrame-to-DataFrame building blocks (flattening, fan-out,
  de-duplication, keyed merges, row-level quality rules)
* ``functions`` Column-level helpers (strict text parsing, tokenising, rendering)
* ``sinks``     writers, part naming, manifests, publishing and the run audit
* ``plans``     the batch jobs and reports, each a function of (spark, tables_dir)
* ``streaming`` Structured Streaming versions of the running counts and deliveries
"""

__version__ = "0.1.0"

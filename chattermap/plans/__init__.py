"""Ready-to-run jobs. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A job's ``*_SQL`` constant is a DuckDB reference query for its result with
default options. The library never runs these queries; the tests compare job output against them.
"""

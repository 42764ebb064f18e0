"""scalelab: PySpark jobs that take raw tables and text through to evaluated models.

The package is organised the way the work flows:

* ``sources``   - readers and writers for CSV, JSON Lines, text and Parquet.
* ``functions`` - column expressions (text assembly, tokenising, arrays).
* ``operators`` - DataFrame operators: cleaning, profiling, ordering and
  sampling, feature building, model fitting and evaluation metrics.
* ``plans``     - end-to-end jobs over the project's tables, one function per
  job taking ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the counting and
  preparation jobs, restartable from a checkpoint.
"""

__version__ = "0.1.0"

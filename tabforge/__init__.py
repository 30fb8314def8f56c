"""tabforge: raw tables to predictions on Spark.

The package turns raw competition-style tables into model features,
trained models and keyed prediction files.  Every step is a Spark job:

* ``sources``   -- reading and writing tables, CSV, ids and weight tables
* ``functions`` -- column expressions (casts, link functions, losses)
* ``operators`` -- DataFrame operators (profiling, cleaning, encoding,
  correlation, joins, nearest neighbours, validation, snapshots)
* ``plans``     -- model training and the end-to-end task jobs
* ``streaming`` -- Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"

"""featurewright: distributed feature preparation for tabular price models on Spark.

The library turns raw tables of mixed numeric and text columns into named, model-ready
features: it loads CSV exports, profiles columns, logs the target, makes exact seeded
train/holdout splits, drops sparse and high-cardinality columns, imputes gaps, one-hot
encodes short text columns, filters low-variance features and reports why each column was
dropped. Every statistic is computed by Spark aggregations on the executors; only a handful
of values per column reach the driver.

Subpackages:

* ``functions``  -- column expressions (missing values, the target log, safe names).
* ``operators``  -- DataFrame-to-DataFrame building blocks and fitted estimators.
* ``sources``    -- table and CSV-export readers.
* ``plans``      -- the end-to-end jobs over the house-sale tables.
* ``streaming``  -- Structured Streaming jobs over the listing feed and export lines.
"""

__version__ = "0.1.0"

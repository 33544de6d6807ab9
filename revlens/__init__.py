"""Spark-native analytics for business-review data.

The package turns raw review-site extracts (reviews, tips, reviewers, businesses, yearly
given-name counts, a region map and pretrained word-vector lines) into activity trends by
country cohort and inferred gender, cleaned text corpora and their term, phrase and vector
statistics, and a star-rating classifier with its evaluation.

Layout:

* ``functions``  column expressions (text normalisation, date validation, hashing, arrays)
* ``sources``    declared schemas, readers, word-vector text lines and table writers
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      complete jobs of the form ``job(spark, data_dir) -> DataFrame``
* ``streaming``  Structured Streaming versions of the incremental jobs

Nothing here creates a SparkSession; every job receives one.
"""

__version__ = "0.1.0"

"""Retail transaction analytics and customer segmentation on Apache Spark.

The package cleans invoice lines, removes cancellations, reports revenue,
scores customers by recency, frequency and monetary value (RFM), filters
outlier customers, transforms and summarizes feature distributions,
clusters customers with k-means, evaluates the clusters and profiles the
resulting segments.  Every step is a DataFrame transformation that Spark
plans and distributes; only small fitted parameters (quantiles, lambdas,
centres) ever reach the driver.

Layout:

* ``sources``    -- readers for the ledger, the line feed and CSV exports.
* ``functions``  -- column expressions (calendar parts, transforms).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- named end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming jobs over the line feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

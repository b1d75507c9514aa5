"""benefitlake: pension-contribution and housing-benefit analytics on Spark.

Subpackages: ``sources`` (raw schemas, scans and the Parquet warehouse),
``functions`` (column rules), ``operators`` (the DataFrame transformations per
domain), ``plans`` (runnable jobs over a raw folder) and ``streaming``
(Structured Streaming jobs).  Run ``python -m benefitlake list`` for the jobs.
"""

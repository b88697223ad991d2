"""martwright: trip and order-item marts, incremental history and data checks on Spark.

Every transformation is a plain ``DataFrame -> DataFrame`` function built from
``pyspark.sql.functions`` so Catalyst can push filters into the scans, prune
columns and plan partial aggregations.  Jobs that publish tables live in
``martwright.plans``; continuous variants live in ``martwright.streaming``.
"""

__version__ = "0.1.0"

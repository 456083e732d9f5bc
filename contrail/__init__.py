"""contrail: flight and weather record processing on Apache Spark.

Every operator is a function from DataFrames to DataFrames built from
Spark's own column expressions, so Catalyst can push filters into scans,
prune columns and plan partial aggregation. Jobs compose the operators,
read landed text lines or typed tables, and write their results.
"""

__version__ = "0.1.0"

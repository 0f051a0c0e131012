"""whorl: fingerprint intake, template management and minutiae matching on Spark.

Every job is a DataFrame plan: sources read Parquet tables with explicit schemas,
operators compose built-in Spark expressions, joins and aggregations, and plans
chain operators into jobs that replace output tables.
"""

__version__ = "0.1.0"

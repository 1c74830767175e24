"""varloom: cohort-scale germline variant analytics on Apache Spark.

Every operator is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole chain.
Jobs in :mod:`varloom.plans` read tables from a folder, run the operators
and write their stages as Parquet.
"""

__version__ = "0.1.0"

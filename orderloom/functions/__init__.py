"""Business rules, each defined once as a Spark SQL expression.

Expressions are plain strings, so they work in `selectExpr`, `where` and `spark.sql` and need no SparkSession.
"""

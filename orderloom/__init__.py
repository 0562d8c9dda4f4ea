"""Order warehouse and monthly customer mart for a handmade goods marketplace, built on Apache Spark."""

__version__ = "0.1.0"

"""End-to-end jobs.  Each takes a SparkSession and the folder of stored tables."""

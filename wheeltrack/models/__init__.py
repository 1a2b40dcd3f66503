"""Models trained on traces with Spark ML."""

"""``job(spark, path)`` entry points."""

"""Column expressions and small array helpers. Nothing here triggers a Spark job."""

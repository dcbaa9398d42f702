"""Column expressions and schema rules. Nothing in this package triggers a Spark job."""

"""Column expressions. Nothing here operates on a DataFrame or triggers a Spark job."""

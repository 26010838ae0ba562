"""Usage models fitted with Spark aggregations."""

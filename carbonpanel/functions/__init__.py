"""Business rules as Spark SQL expressions, shared by catalog views and DataFrame code."""

"""Column expressions. They only build query plans and never trigger a Spark job."""

"""Column expressions, composed entirely of built-in Spark functions that run in the JVM."""

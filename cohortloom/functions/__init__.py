"""Column expressions: each takes Columns and returns a Column that Spark evaluates in the JVM."""

"""Column expressions that use only Spark built-ins, so all processing stays in the JVM."""

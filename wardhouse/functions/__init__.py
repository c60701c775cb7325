"""Column expressions built only from native Spark functions, so all row processing stays in the JVM."""

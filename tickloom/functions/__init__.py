"""Column expressions. They take and return ``Column`` and run in the JVM."""

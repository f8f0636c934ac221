"""Column expressions used across the lake: all JVM-side built-ins."""

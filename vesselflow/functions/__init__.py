"""Column expressions for time, distance, grids and data quality rules. All of them run in the JVM."""

"""Native column expressions. Each takes column names or columns and is evaluated entirely in the JVM."""

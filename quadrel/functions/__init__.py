"""Column expression builders. Each takes column names and is evaluated entirely in the JVM."""

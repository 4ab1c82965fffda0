"""Column expressions for time, geospatial and JSON data. All run natively in the JVM."""

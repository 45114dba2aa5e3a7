"""Column expressions for text, numbers, times, CSV and JSON. All of them run inside the JVM."""

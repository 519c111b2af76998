"""Column expressions for timestamps, numbers, JSON and CSV text. All run natively in the JVM."""

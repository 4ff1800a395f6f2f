"""Column expressions for text, timestamps, binary data and JSON, all evaluated in the JVM."""

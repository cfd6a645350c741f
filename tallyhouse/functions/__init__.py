"""Column expressions for strings, timezone-naive timestamps and money. All run in the JVM."""

"""Column expressions for money, dates, text and charges. All of them run inside the JVM."""

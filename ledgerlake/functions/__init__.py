"""Column expressions for text, money, dates and CSV. All are built-ins that run in the JVM."""

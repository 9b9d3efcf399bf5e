"""Column expressions for parsing, text formatting and valuation. All run in the JVM, without Python UDFs."""

"""Column expressions with the exact semantics the analyses need (all JVM-side, no UDFs)."""

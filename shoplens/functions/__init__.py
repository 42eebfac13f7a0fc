"""Column expressions and small value types shared by the operators."""

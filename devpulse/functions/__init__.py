"""Column expressions and payload schemas shared by every layer."""

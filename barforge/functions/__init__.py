"""Column expressions and table schemas shared by every operator."""

"""Column expressions shared by the plans: calendar arithmetic and exact rounding."""

"""Column expressions shared by the operators: parsing, exact rounding and stage lookups."""

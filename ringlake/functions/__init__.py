"""Column expressions for casting raw values, date arithmetic and JSON parsing."""

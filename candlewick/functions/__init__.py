"""Column expressions: lenient number, volume, percent and time parsing."""

"""Column expressions for the formulas and validation rules shared by all jobs."""

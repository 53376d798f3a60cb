"""Column expressions: number parsing, KPI predicates, device identity and taggers."""

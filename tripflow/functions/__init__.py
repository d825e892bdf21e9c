"""Column expressions shared by the operators: time, money, JSON and ride predicates."""

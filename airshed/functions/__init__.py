"""Column expressions shared by the operators: exact means and rounding, time, ordering."""

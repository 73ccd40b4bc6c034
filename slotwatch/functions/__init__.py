"""Column expressions shared by the operators: buckets, rounding, verdicts, text."""

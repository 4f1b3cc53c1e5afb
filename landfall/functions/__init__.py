"""Column expressions shared by the operators: URL parsing, dates and rates.

All are compositions of Spark built-ins, so they stay inside whole-stage
code generation and never call into Python per row.
"""

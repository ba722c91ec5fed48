"""Column expressions shared by the operators, and NumPy routines that run on executors.

Arguments typed ``str`` accept a column name or any other SQL expression.
"""

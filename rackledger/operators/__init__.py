"""Domain-agnostic DataFrame operators. Each takes DataFrames and returns a DataFrame.

Column names that begin with an underscore are reserved for the operators' temporary columns.
"""

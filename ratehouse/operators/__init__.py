"""Generic DataFrame operators for keyed tables, parameterized by key and column names.

All operators are designed to handle skewed keys.
"""

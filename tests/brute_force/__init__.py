"""Plain Python reference implementations that compute each job's expected output row by row.

Each function is named after its job, takes the input tables as lists of dicts, and returns the
expected rows as tuples. This package does not depend on the library under test.
"""

"""Column expressions: parsing, ids, payload fields, money and text formats.

All are built from Spark SQL functions, so they run inside whole-stage
code generation on the executors.
"""

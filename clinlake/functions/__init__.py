"""Column expressions: JSON paths, FHIR datatypes, text cleaning and digests.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside whole-stage code generation; nothing runs in Python per row.
"""

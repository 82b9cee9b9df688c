"""Column expressions used by every curation job.

All helpers take and return ``pyspark.sql.Column`` objects and are built from
Spark's own functions, so they stay inside whole-stage code generation. No
helper runs Python per row.
"""

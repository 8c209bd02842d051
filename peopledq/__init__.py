"""People-data quality and workforce analytics on Spark.

Cleanses and validates names, emails, birth dates, UK National Insurance
numbers, addresses and job histories; enforces declarative contracts and
integrity checks; publishes a masked review with audit logs and quality
metrics; and answers point-in-time workforce and profiling queries.  Every
operator is a lazy ``DataFrame -> DataFrame`` transformation built from native
Spark expressions.
"""

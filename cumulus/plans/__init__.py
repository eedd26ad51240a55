"""Jobs: each reads stored tables, runs operators and writes its tables.

Every job is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding the input tables; it returns the job's result table as read
back from storage (or, for reports, the lazy result).
"""

"""Built-in queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query runs the library with default settings on a directory of input tables. Queries that run
a job publish its output to a new scratch directory and read the result back. If the expected
result can be expressed in plain SQL, a ``.sql`` file of the same name is stored next to the query.
"""

from datetime import date

RUN_DAY = date(2024, 12, 20)

"""Period-over-period retail sales reporting on Spark.

Year-to-date and month-to-date comparisons against the same span of the
previous year, stored as snapshots per as-of date, and monthly reports built
from each month's latest month-to-date snapshot.  See ``tillroll.plans`` for
the reports and jobs, ``tillroll.streaming`` for the streaming jobs.
"""

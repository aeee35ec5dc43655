"""Predefined jobs and reports. Each takes a SparkSession and a directory of input tables.

The directory contains ``raw_events.parquet`` and the other inputs. Reports also accept the path of a built
warehouse, in which case they read its stored tables. Jobs that persist tables write to ``output``, or to a new
directory under ``spark.checkpoint.dir``. The ``sql`` directory contains equivalent queries in plain SQL.
"""

from datetime import date

from revloom.period import DateWindow, Run

# Default reporting period, used when a query is not given a run.
DEFAULT_RUN = Run(
    DateWindow.of("2026-01-01", 40),
    calendar=DateWindow.between("2026-01-02", "2026-02-09"),
    run_date=date(2026, 2, 11),
)

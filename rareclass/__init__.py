"""rareclass: Spark jobs for landing, validating and evaluating labelled tables with a rare class.

The package is organised by what a job touches:

- ``sources``   – delivery files (CSV, ZIP, JSON reports), the landing log and landing jobs.
- ``operators`` – DataFrame-to-DataFrame building blocks: current rows, profiling, checks,
  sampling, drift, metrics, scoring, scaling, models and resampling.
- ``plans``     – stage jobs that combine operators and write their outputs, plus one job
  function per named query taking ``(spark, base_dir)``.
- ``streaming`` – Structured Streaming versions of landing, upserts and monitors.
- ``functions`` – shared column expressions and the bucketed running-total helper.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions that run in Python workers (mapInPandas) are pickled with their code, so
    # executors need no installed copy of this package.
    try:
        import sys

        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, ValueError):
        pass


_ship_by_value()

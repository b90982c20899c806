"""casebook: analytics case studies as composable Spark DataFrame jobs.

The package turns raw tables into cleaned tables, reports, statistical tests
and fitted models, with every step expressed as Spark SQL / DataFrame work so
that it scales out with the data:

* ``casebook.sources``   - declared schemas, table loading, CSV and Parquet sinks
* ``casebook.functions`` - column expressions: parsers, text repair, bins
* ``casebook.operators`` - reusable DataFrame operators (profiling, joins,
  aggregates, quantiles, distributions, windows, encoders, models, evaluation,
  time series)
* ``casebook.plans``     - the end-to-end jobs, one module per subject area
* ``casebook.streaming`` - incremental versions of jobs fed by arriving rows
"""

__version__ = "0.1.0"

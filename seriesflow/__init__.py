"""seriesflow: analytics over many measured time series at once, on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``sources``    typed readers for the raw tables, CSV helpers, model and detector stores
* ``functions``  column expressions (time parsing, transforms, JSON payloads)
* ``operators``  reusable series operators (cleaning, grids, windows, decomposition,
                 diagnostics, splits, forecasting, regression, recommendation, anomalies)
* ``plans``      end-to-end jobs over the raw tables, one function per job
* ``streaming``  Structured Streaming jobs for live sensor data

Every job takes a ``SparkSession`` and the folder holding the tables and returns a
DataFrame; jobs that persist tables or models write below ``spark.checkpoint.dir``.
"""

__version__ = "0.1.0"

"""aloft: PySpark operators and jobs for predicting late departures of scheduled flights.

The library turns raw flight, weather-report and airport tables into a clean, time-aligned
training set, derives features that only use what is known at a decision cutoff, and trains,
validates, ensembles and explains classifiers on it. Every step is a Spark DataFrame or MLlib
job, so the same code runs on a laptop session and on a large cluster.

Sub-packages:

* ``aloft.sources``   reading and writing tables and stage tables
* ``aloft.functions`` column expressions (lenient casts, clock times, time zones, code flags)
* ``aloft.operators`` reusable DataFrame operators (cleaning, joins, profiling, windows,
  graph, forecasting, sampling, model input, validation, models, evaluation, explanation)
* ``aloft.plans``     the named jobs and reports built from the operators
* ``aloft.streaming`` incremental versions of the cleaning and statistics jobs
"""

__version__ = "0.1.0"

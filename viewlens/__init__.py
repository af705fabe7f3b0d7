"""viewlens: Spark jobs and reports over product-view logs.

The package reads landed comma-separated view logs (as text files or as a
table of lines) and typed app view events, cleans them with built-in Spark
expressions, and computes the product, user, device and time reports that a
web shop's analytics team runs over them, in batch and as streams.

Command lines:

* ``viewlens/plans/jobs.py``: the three log reports as sorted tab-separated files;
* ``viewlens/plans/run_query.py``: any query of a data set folder, by name;
* ``viewlens/streaming/run.py``: the streaming and incremental jobs.
"""

__version__ = "0.1.0"

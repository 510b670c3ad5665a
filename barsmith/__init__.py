"""barsmith: market price bars (OHLCV) on Spark.

Composable DataFrame functions that land exchange responses, type and clean
bars, resample them, derive technical indicators and training labels, keep a
type-2 revision history, and report on data quality and freshness.

Sub-packages:

* ``functions`` - column expressions (interval widths, time parsing, guards).
* ``sources``   - readers for landed files, exchange responses and reports.
* ``sinks``     - schema-enforcing writers (full replace, dynamic partition
                   overwrite, versioned tables, append-only logs).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs that read a data folder and return a result.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

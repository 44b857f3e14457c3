"""panelcast: monthly incident-count panels and forecasts as Spark DataFrame jobs.

The package turns a log of timestamped, geolocated incident records into clean
incident tables, gap-free monthly panels per (ward, category), lag features and
time splits, fits forecasters across all series at once with MLlib, and scores
them with rolling-origin backtests. Every operator takes and returns
DataFrames, so Catalyst plans each job as a whole.

Subpackages:

* ``functions``  - column expressions (text cleanup, time parsing, hashing, formatting)
* ``sources``    - table schemas, feed parsing, CSV round trips, model persistence
* ``operators``  - relational building blocks (filters, versions, panels, profiles, models)
* ``plans``      - composed jobs that read tables and return or write results
* ``streaming``  - Structured Streaming versions of the ingest and count jobs
"""

__version__ = "0.1.0"

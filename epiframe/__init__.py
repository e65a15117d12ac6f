"""Spark-native analytics for entity-by-day panel data.

The package turns daily per-entity reports (for example case counts per
country) into a clean panel, rolling per-capita incidence, week-over-week
growth factors, column profiles, quality checks and published datasets.
Every step is a DataFrame-to-DataFrame function built from Spark's own
operators, so Catalyst plans it and the work runs distributed.

Subpackages:

* ``functions`` -- Column-level expressions (date coercion, IEEE ratios,
  half-even rounding, number-token parsing).
* ``operators`` -- DataFrame operators: projections, windows,
  aggregates, profiles and quality checks.
* ``sources`` -- readers and writers: CSV files landed as text lines,
  typed CSV round trips, report publication, an HTTP feed source.
* ``plans`` -- the composed jobs: clean panel, metrics, review,
  diagnostics and the daily refresh.
* ``streaming`` -- Structured Streaming versions of the upsert, the
  checks, the file ingest and the metrics.
"""

DEFAULT_ENTITIES = ("Ecuador", "Argentina")

"""tollgate: a Spark-native engine for onboarding untrusted data.

The package reads partner feeds, file deliveries, event streams and change
logs; normalises, deduplicates and validates them against declared rules;
quarantines bad records and files with machine-readable reasons; and builds
profiles, reconciliations, reports and curated tables. Every operator is a
function from DataFrames to a DataFrame, so Catalyst plans the whole job.

Sub-packages:

* ``functions``  - Column expressions (strip, ISO 8601, numbers, strict JSON).
* ``sources``    - table readers and writers (CSV/JSONL scans, JSONL, CSV export).
* ``operators``  - the data operators (validation, reports, deliveries, CDC...).
* ``plans``      - end-to-end jobs, one function ``(spark, data_dir)`` per query.
* ``streaming``  - Structured Streaming jobs (ingest, routing, upserts, windows).
"""

__version__ = "0.1.0"

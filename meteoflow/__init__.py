"""meteoflow: a PySpark engine that turns feeds of nested weather observations
into clean, analysis-ready tables, in batch or as a stream.

Packages:
  functions  Column -> Column conversions (Celsius, compass, local clock).
  sources    Readers and writers for the location list, fetch log, raw store,
             staged snapshot and curated target (Parquet, JSON, JDBC), and the
             HTTP fetch itself.
  operators  DataFrame -> DataFrame steps: the 45-minute gap rule, fetch
             resolution, flattening, quality checks, incremental load and reports.
  plans      The end-to-end jobs: ingest, curate, load, refresh.
  streaming  The same rules as Structured Streaming queries with state.
"""

__version__ = "0.1.0"

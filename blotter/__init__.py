"""blotter: Spark jobs over public-safety incident records.

Yearly archives and daily snapshots of incident reports are cleaned, located,
classified into an offence taxonomy, merged into keyed serving tables, profiled,
modelled and forecast, all as Spark DataFrame, SQL, MLlib and Structured
Streaming jobs.

Layout:
  sources/    table readers with declared schemas, CSV scans and sinks
  functions/  column expressions (text, dates, coordinates, hashing)
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs, one function of (spark, data_dir) per result
  streaming/  Structured Streaming jobs over daily snapshot files
"""

__version__ = "0.1.0"

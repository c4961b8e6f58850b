"""Named jobs. Each public job takes ``(spark, folder)``, reads the tables it
needs from ``folder`` and returns a DataFrame; the reference SQL constants
beside them state the same results for DuckDB."""

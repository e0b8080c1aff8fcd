"""Multi-team volunteer rosters on Spark: ingestion, staffing, workload, substitutes and reports."""

__version__ = "0.1.0"

"""tidepool: click-stream, probe-capture and log analytics on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``,
``functions``), thin readers and writers (``sources``), batch jobs that tie them
together over whole tables (``plans``), and Structured Streaming pipelines
(``streaming``).  Every job is declared with the DataFrame API so Catalyst can
push filters and projections into the Parquet scans and plan the shuffles.
"""

from tidepool.session import build_session, run_dir, scratch_dir

__all__ = ["build_session", "run_dir", "scratch_dir"]

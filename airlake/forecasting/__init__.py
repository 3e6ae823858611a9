"""Monthly series and automatic per-series forecasters run in parallel on Spark."""

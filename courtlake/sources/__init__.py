"""Feed reads with explicit schemas, and CSV and JDBC sinks and sources."""

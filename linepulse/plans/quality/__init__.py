"""Feed data quality checks: invalid records, schema drift, gaps, latency and bad GPS fixes."""

"""Record sources and sinks: stored tables, Kafka topics and file-based topics."""

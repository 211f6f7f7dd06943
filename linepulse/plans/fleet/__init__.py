"""Fleet and performance analytics based on vehicle telemetry."""

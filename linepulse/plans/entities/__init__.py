"""Jobs on decoded GTFS-realtime entities, covering data that the published messages omit."""

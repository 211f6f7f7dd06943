"""Live tables that upsert one current row per vehicle, stop call, alert or weather reading."""

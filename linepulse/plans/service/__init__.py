"""Stop-level service metrics derived from trip updates."""

"""Weather conditions and their effect on vehicle performance."""

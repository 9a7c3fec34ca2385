"""Activity models and maps of descriptor space."""

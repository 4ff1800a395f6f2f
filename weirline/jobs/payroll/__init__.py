"""Jobs that process salary records."""

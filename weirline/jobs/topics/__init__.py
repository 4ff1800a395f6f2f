"""Jobs that consume message topics and monitor consumer groups."""

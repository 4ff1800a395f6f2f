"""Jobs that read and write wide-column tables."""

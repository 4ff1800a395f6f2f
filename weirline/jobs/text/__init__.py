"""Word counts and line handling for a text feed."""

"""Decoding, indexing and alerting on a topic of host metrics."""

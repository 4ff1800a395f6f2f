"""Stateful operators and utilities for running, resuming and replaying streams."""

"""Helpers that lower size thresholds so that small tables exercise the large-table code paths."""

import pytest

from weirline.operators import count_windows
from weirline.plans import blocks, lookup, tiles


def lower_skew_thresholds(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat keys with only a few rows as hot keys."""
    monkeypatch.setattr(blocks, "SAMPLE_RATE", 1.0)
    monkeypatch.setattr(blocks, "SAMPLES_PER_BLOCK", 2)
    monkeypatch.setattr(blocks, "MIN_CUTS_PER_KEY", 2)
    monkeypatch.setattr(tiles, "SAMPLE_RATE", 1.0)
    monkeypatch.setattr(tiles, "TILE_ROWS", 2)
    monkeypatch.setattr(count_windows, "CHUNK_ROWS", 10)


def disable_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 0)

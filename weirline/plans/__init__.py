"""Query plan patterns that balance work across tasks when the data is skewed by hot keys."""

"""Analytics over a stream of wiki page edits."""

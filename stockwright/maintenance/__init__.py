"""Persisted tables updated incrementally from each export, at a cost proportional to the changes."""

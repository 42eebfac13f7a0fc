"""Persisted tables that are updated incrementally instead of being fully rebuilt."""

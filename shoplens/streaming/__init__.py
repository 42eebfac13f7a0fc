"""Structured Streaming jobs that produce exact results despite late, duplicate or out-of-order rows."""

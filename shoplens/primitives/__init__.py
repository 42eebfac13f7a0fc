"""Join, ordering and pair-counting primitives that stay distributed under heavy key skew."""

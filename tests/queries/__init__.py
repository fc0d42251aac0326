"""End-to-end query tests on sample, edge-case and empty tables."""

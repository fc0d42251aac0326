"""Test helpers: row comparisons, edge-case tables and reference implementations of the queries."""

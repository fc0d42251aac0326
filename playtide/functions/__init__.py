"""Column expressions, plus numeric and HTML parsing helpers that run on executors."""

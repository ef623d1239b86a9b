"""Column helpers: epoch-millisecond time arithmetic and report-line rendering."""

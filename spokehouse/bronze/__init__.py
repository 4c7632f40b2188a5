"""Bronze layer: ingest source CSV files into the target paths defined by a manifest."""

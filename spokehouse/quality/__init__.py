"""Data quality checks for the feeds and the star schema, whose files enforce no constraints."""

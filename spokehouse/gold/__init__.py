"""Gold layer: a star schema with one fact table and four dimensions, and its maintenance jobs."""

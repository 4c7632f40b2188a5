"""The silver layer: one typed Parquet table per dataset, with rejected records quarantined."""

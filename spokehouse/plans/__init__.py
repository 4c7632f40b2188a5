"""Load pipelines that run the layers in sequence."""

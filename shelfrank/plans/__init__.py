"""Multi-stage pipelines, including the daily run from raw files to a trained model."""

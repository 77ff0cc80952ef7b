"""Segmentation of large case registries on Spark: ingestion, cleaning, clustering and profiling."""

__version__ = "0.1.0"

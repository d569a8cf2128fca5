"""Batch jobs that build and maintain tables, and the pipelines that orchestrate them."""

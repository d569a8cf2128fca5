"""Ingest, enrich and analyse streams of wiki change events on Apache Spark.

feed -> message log -> silver (one row per event) -> gold (window counts) -> reports
"""

__version__ = "0.1.0"

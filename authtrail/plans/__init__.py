"""Whole jobs built from the operators: ingest, detection and reporting."""

"""Inputs: raw log lines (tables or text files), the reputation feed and saved models."""

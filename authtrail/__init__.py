"""Spark jobs that find suspicious source addresses in SSH authentication logs.

Raw syslog lines become typed events, events become a six-number behaviour
profile per source address, and each address is judged by brute-force rules
together with an autoencoder's reconstruction error. Every step is a
DataFrame-to-DataFrame function, so one file and a fleet's logs run the same.
"""

from authtrail.config import DEFAULT, FEATURES, DetectorConfig

__all__ = ["DEFAULT", "FEATURES", "DetectorConfig"]

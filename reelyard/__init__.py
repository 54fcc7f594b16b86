"""Reelyard builds, maintains and analyzes a film and television catalog on Apache Spark."""

__version__ = "0.1.0"

"""Transformations from raw landed data to catalog rows. Each takes and returns DataFrames."""

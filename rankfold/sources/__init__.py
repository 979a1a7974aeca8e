"""Readers that turn landed inputs into typed DataFrames plus quarantines."""

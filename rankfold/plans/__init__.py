"""Analytic queries as DataFrame -> DataFrame functions."""

"""Reusable ``DataFrame -> DataFrame`` transformations used by the analyses and jobs."""

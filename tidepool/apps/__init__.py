"""Standalone applications, each starting its own Spark session."""

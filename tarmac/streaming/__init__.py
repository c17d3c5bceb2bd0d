"""Structured Streaming jobs over the flight-record store and landing CSV exports."""

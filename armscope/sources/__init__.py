"""Scans of the raw inputs and saved reports, with declared schemas."""

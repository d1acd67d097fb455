"""Whole jobs: the report job, the dashboard load and every analysis over a folder of tables."""

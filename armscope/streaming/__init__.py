"""Incremental versions of the assignment, funnel and revenue reports over a streamed event log."""

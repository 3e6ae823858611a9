"""Continuous ingest and rollups with checkpointed progress and state."""

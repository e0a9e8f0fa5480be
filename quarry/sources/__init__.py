"""Readers, sinks and the snapshot table used to merge batches."""

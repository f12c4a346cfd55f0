"""Checkpointed streaming jobs and batch-folder sinks."""

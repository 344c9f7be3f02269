"""Structured Streaming jobs with checkpointed sources and committed sinks."""

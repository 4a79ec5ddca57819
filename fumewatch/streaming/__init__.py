"""Structured Streaming: watched landing directories, checkpointed alert
streams and ordered sinks."""

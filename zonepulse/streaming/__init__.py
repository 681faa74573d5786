"""Structured Streaming: the live surge job, its sinks and a replay of its micro-batch rule."""

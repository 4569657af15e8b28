"""Structured Streaming sources, stateful operators and exactly-once sinks."""

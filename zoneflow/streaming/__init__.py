"""Structured Streaming sources and sinks for the record flow."""

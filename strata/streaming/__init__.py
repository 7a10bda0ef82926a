"""Structured Streaming jobs and the stateful merge they keep per borehole."""

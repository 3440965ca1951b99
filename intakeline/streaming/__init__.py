"""Structured Streaming jobs: each keeps its progress in a checkpoint folder, so
stops and restarts neither repeat nor skip input, and each writes to a sink
that commits exactly once per micro-batch."""

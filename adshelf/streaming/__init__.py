"""Structured Streaming jobs: running scores, top-k lists, activity counts,
request volume and staged loads, published as keyed tables per micro-batch."""

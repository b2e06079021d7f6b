"""Tables updated incrementally by Structured Streaming instead of being recomputed daily."""

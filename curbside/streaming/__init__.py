"""Structured Streaming jobs. Each can stop at any point and resume from its checkpoint."""

"""Structured Streaming versions of the jobs. None uses a watermark, so late-arriving sales are never dropped."""

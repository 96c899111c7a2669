"""Structured Streaming jobs over the quote feed and the replay-safe batch
log they write to."""

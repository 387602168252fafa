"""The speed layer: Structured Streaming jobs over the metric log."""

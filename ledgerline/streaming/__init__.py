"""Long-running jobs on Structured Streaming."""

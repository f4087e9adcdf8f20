"""Event-time streaming versions of the jobs, on Structured Streaming."""

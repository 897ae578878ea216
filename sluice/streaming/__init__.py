"""Standing-query (Structured Streaming) forms of the gate jobs."""

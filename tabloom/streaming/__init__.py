"""Jobs implemented as restartable Structured Streaming queries."""

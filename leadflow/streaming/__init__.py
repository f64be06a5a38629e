"""Tables updated incrementally by Structured Streaming between daily refreshes."""

"""Incremental table updates with Structured Streaming, handling late-arriving and duplicate rows."""

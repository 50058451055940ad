"""Jobs driven by feed files arriving over time (Structured Streaming)."""

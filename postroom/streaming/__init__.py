"""Structured Streaming jobs. No watermarks are set, as even years-old mail must be processed."""

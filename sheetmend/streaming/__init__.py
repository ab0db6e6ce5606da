"""Structured Streaming jobs: uploaded lines to cells, and a repeated-sample watch."""

"""Structured Streaming jobs over arriving kitchen-line files."""

"""Structured Streaming versions of the operators, with state and outputs that survive restarts."""

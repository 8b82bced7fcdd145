"""Execution planning utilities: size estimation, skew handling and lookup joins."""

"""Structured Streaming upkeep of silver air, silver traffic and gold."""

"""Readers of landed tables and provider responses, and the request planner."""

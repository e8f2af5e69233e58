"""Gives these tests the shared session."""

from tests.conftest import spark

__all__ = ["spark"]

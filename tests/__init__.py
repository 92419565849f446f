"""Test suite for tollkeep."""

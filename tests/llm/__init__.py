"""Tests for the corpus operators. All texts, addresses and credentials used here are synthetic."""

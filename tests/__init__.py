"""Tests for the roadcast library."""

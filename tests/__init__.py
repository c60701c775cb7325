"""Tests for the wardhouse library."""

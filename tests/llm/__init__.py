"""Tests for the corpus operators. All texts, turns, pages and vectors built here are synthetic."""

"""Tests for the corpus operators. All texts, pages and benchmark items are synthetic."""

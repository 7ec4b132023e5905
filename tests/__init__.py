"""Tests for the flowguard library."""

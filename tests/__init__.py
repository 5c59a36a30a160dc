"""Tests for the threshmill library."""

"""Tests for the rxgap library."""

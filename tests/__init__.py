"""Tests for the ticketrail library."""

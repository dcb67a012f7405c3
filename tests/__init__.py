"""Tests for labelmill."""

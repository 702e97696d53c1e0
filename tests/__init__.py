"""Tests for the clausegrid package."""

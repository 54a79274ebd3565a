"""Test suite for tierwise."""

"""Tests for the training corpus operators."""

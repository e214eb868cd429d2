"""Tests for the corpus operators. All texts, labels and credentials they create are synthetic."""

"""Tests for the corpus operators. All texts and labels are synthetic."""

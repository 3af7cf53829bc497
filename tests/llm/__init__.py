"""Tests for the corpus operators. All texts, vectors and chat turns built here are synthetic."""

"""Tests for the LLM training data operators. All test documents are synthetic."""

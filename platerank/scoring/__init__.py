"""Staging models, the score table and its history."""

"""Recommendations, leaderboards, cards and exports derived from the score table."""

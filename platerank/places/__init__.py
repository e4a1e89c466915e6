"""Relationships between places: proximity, similarity and duplicate listings."""

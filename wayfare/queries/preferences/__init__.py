"""Queries on route preferences: nightly scoring, serving and evaluation."""

"""Shared test data builders, reference implementations and comparison helpers."""

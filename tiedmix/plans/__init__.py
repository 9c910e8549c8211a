"""Skew-resistant execution strategies that keep task and shuffle sizes bounded on hot keys."""

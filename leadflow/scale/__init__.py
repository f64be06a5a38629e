"""Skew-resistant joins, window operations and graph algorithms that return exact results."""

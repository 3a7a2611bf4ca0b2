"""Composable DataFrame transformations that implement the analysis."""

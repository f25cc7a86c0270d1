"""Operators that turn raw text, pages and vectors into training data."""

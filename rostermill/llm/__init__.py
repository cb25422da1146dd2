"""Operators that turn raw web captures and texts into training data for language models."""

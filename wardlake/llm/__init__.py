"""Operators that turn raw web documents into training data for language models.

Each module holds one operator; ``queries`` applies them to the tables of a data
folder. Nothing outside this package imports it.
"""

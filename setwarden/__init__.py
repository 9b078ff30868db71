"""Maintain very large keyed sets of strings, such as allow lists and block lists, with Spark."""

__version__ = "0.1.0"

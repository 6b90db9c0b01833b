"""Subscriber-plant network analysis and load allocation."""

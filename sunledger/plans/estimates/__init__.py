"""Sampling jobs and approximations with known error bounds."""

"""Pricing, discount, partner and subscriber jobs."""

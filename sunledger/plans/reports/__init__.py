"""Statement and generation reports as JSON documents, JSON Lines and pages."""

"""Jobs that protect the personal data of subscribers."""

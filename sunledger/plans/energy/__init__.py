"""Energy reports by installation, subscriber and plant."""

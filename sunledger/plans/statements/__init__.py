"""Jobs that build and maintain the monthly energy-credit statement."""

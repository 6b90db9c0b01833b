"""Default job parameters."""

from datetime import date

# Default report scope: one plant, its generating unit and nine of its installations.
PLANT_NAME = "UFV_TALVORIM"
GENERATING_UNIT = "900000700"
INSTALLATIONS = tuple(str(number) for number in range(700101, 700110))
INSTALLATION_NUMBER = 700101
MIN_YEAR = 2023

# The latest complete year.
CLOSED_YEAR = 2025
CLOSING_MONTH = date(CLOSED_YEAR, 12, 1)

# Personal data is retained for subscribers who have been credited since this month.
RETENTION_CUTOFF = date(2024, 1, 1)

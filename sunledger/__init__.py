"""Energy-credit statements, reports and analytics for shared solar generation, on Spark."""

__version__ = "0.1.0"

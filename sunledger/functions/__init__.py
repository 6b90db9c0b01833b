"""Column expressions for string parsing, calendar periods and pricing.

All use Spark built-ins only, and their results do not depend on ANSI mode or the time zone.
"""

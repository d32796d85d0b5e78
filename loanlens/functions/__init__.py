"""Column builders and reusable analytics (weighted average, calendar
differences, shares of a group total, ranks within a group, running totals)."""

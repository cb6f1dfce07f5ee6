"""Column functions: numeric rounding, dates, money and text parsing."""

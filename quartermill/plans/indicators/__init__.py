"""Indicators that supplement the three reports: by territory, industry, mission and company, and over time."""

"""Collaboration network of companies and research units. Links are included regardless of date."""

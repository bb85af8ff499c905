"""The three quarterly reports and their underlying tables."""

"""Descriptive analyses of income, crime and housing, and of how they relate."""

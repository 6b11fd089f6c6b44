"""Comarca: crime, household income and contact-centre data by municipality, on Spark."""

__version__ = "0.1.0"

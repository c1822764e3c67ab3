"""Reconcile ad server delivery against media plans and generate bills."""

__version__ = "0.1.0"

"""Readers for the payment feeds and writers for alerts and reports."""

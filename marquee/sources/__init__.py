"""Readers for the booking store exports and feeds."""

"""Structured Streaming jobs over arriving seat sales, bookings and requests."""

"""marquee: a PySpark analytics and booking engine for assigned-seat cinemas.

The package turns the exported tables of a cinema booking store (movies,
theaters, auditoriums, seats, showtimes, bookings, booking_seats) and its
feeds (booking_requests, showtime_changes, cancellations) into gold tables,
analyst answers, data-quality audits, maintained store tables and booking
decisions.  Everything runs as DataFrame, Spark SQL and Structured Streaming
jobs; Python only runs inside Spark tasks where a rule is sequential.
"""

from marquee.session import build_session, use_utc, checkpoint_root
from marquee.sources.store import Store, AS_OF

__all__ = ["build_session", "use_utc", "checkpoint_root", "Store", "AS_OF"]

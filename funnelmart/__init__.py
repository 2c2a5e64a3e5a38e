"""Sales-funnel analytics on Spark: chat leads, bookings, POS invoices and ad spend, joined by phone number."""

__version__ = "0.1.0"

"""Table-in, table-out operators over leads and bookings."""

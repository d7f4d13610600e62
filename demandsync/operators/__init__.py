"""DataFrame transformations that turn bookings into requests."""

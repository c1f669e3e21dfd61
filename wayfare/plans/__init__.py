"""Business logic as DataFrame-to-DataFrame transformations. Nothing here publishes data."""

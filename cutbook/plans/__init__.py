"""Business logic for movements, as DataFrame transformations that do not modify any table."""

"""DataFrame → DataFrame operators over the operational tables."""

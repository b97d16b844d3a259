"""DataFrame-to-DataFrame operators over the retail tables."""

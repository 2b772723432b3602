"""DataFrame-to-DataFrame operators: cleaning, dimensions, offers, maintenance, feeds."""

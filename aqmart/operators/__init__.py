"""DataFrame-to-DataFrame operators; inputs and outputs stay at the edges."""

"""Farm sheets in the wider legacy layout, processed with the two rule sets used to produce earlier results."""

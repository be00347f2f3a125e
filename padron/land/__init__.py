"""Land concentration analysis of the 1914 land register, with parcels aggregated by owner."""

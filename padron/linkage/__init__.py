"""Record linkage of districts and people between the 1895 and 1914 censuses."""

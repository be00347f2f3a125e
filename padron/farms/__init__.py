"""Jobs for the 1895 farm returns: the distribution of farms, land, crops and machines by size and tenure."""

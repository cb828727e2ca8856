"""Models that tune matching and survivorship from labelled pairs or unlabelled records."""

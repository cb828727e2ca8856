"""Master data management steps implemented as DataFrame transformations."""

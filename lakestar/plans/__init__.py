"""Domain jobs of the arrivals lake, composed from the generic operators."""

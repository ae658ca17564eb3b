"""Loading and reporting steps, implemented as DataFrame transformations over all series at once."""

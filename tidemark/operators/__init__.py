"""DataFrame operators of the keyed-warehouse model."""

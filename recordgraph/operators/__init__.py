"""DataFrame operators of the mapping: parse, validate, map, serialise, handle errors."""

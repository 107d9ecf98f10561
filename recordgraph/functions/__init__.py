"""Column-level functions: decoding, JSON values, RDF terms and Turtle text."""

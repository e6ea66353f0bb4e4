"""Column-level building blocks: coordinates, distances and the wire format."""

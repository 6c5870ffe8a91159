"""First-stage retrieval: user and vacancy embedding models, and nearest-neighbour search."""

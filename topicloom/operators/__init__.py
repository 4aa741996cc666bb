"""DataFrame transformations: text preprocessing, vocabularies, topic models and nearest-neighbour search."""

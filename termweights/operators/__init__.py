"""DataFrame operators: text, tagging, lexicon, weights, relations, sketches, similarity."""

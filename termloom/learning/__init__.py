"""Models trained on the document-term matrix, with term weights kept in distributed tables."""

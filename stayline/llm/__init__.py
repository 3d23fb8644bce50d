"""Training-corpus preparation: duplicates, filters, extraction and mixing of documents."""

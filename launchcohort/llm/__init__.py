"""Training-data operators over whole corpora: filtering, de-duplication, search and mixing."""

"""Structured Streaming jobs: landed files consumed batch by batch and merged into stores."""

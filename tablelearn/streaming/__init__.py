"""Structured Streaming jobs: continuously maintained scores and answers to arriving queries."""

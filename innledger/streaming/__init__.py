"""Structured Streaming versions of admission, pricing and balances."""

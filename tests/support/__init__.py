"""Test data and simple, unoptimised reference implementations of the sequential rules."""

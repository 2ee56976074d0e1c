"""Distributed primitives that keep tasks balanced under heavy key skew."""

"""Scalar column functions used by reports and cards."""

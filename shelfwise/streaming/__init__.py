"""Keeping the weekly units table current as daily rows keep arriving."""

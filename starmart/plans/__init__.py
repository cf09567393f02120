"""Warehouse, mart, report and maintenance plans as DataFrame functions."""

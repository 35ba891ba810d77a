"""Reusable DataFrame operators: keys, survivors, top-k, growth, sections, warehouse
building blocks, marts, checks and analytics."""

"""Whole jobs: the warehouse build, integrity checks, publishing and the full refresh."""

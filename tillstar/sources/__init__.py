"""Inputs: the landing-folder listing, delivered sales lines, whole CSV file texts
and CSV folders, turned into the typed staging table."""

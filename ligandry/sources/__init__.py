"""Readers and writers for input tables, SMILES and SDF files, and stored results."""

"""Graph algorithms that cannot be written as column expressions, run on Arrow batches in tasks.

These cover SMILES branch parsing, ring perception and canonicalisation. All other molecular
properties are derived by Spark, in ``ligandry.functions``.
"""

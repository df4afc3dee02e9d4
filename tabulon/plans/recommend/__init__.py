"""Content, item, demographic and hybrid rating predictors without dense matrices.

Titles identify items.  Similarities are long tables of pairs, never square
matrices, and the content and demographic predictors use factorised sums that are
linear in the ratings (see ``predict``).
"""

"""Classifiers, tree ensembles and model explanations. This is the only code that runs in Python workers."""

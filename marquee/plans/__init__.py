"""Compositions of operators: the silver model, pipelines and stored tables."""

"""Operators for preparing language-model training text at cluster scale.

Each module holds one operator and the job that applies it to stored tables.
Operators take DataFrames and column names and return DataFrames with their
real outputs; jobs are functions of (spark, tables folder).  Nothing outside
this subpackage imports it.
"""

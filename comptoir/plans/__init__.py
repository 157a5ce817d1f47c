"""Domain pipelines: staging models, marts, measures and checks per domain.

Each domain is a class whose properties are lazy DataFrames built from the
raw tables; module-level job functions taking ``(spark, base)`` return one
model each.
"""

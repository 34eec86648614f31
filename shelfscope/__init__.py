"""Retail brand analytics on Spark.

From household purchase lines, shelfscope measures brand loyalty, repeat
purchase, distribution-adjusted penetration and brand substitution; from
brand-level features it scores and ranks growth and evaluates a model's
predictions. Every operator is a lazy DataFrame transformation that handles
all categories and periods in one distributed plan.
"""

"""basketlens: customer analytics on Apache Spark.

Cleaning of landed invoice lines, RFM scoring, churn features and models,
segmentation, evaluation, the customer mart and its dashboard reports, and
a streaming cleaner, written as DataFrame / MLlib / Structured Streaming
jobs. Named jobs live in ``basketlens.plans.jobs``; the operators they are
built from in ``basketlens.operators``.
"""

__version__ = "0.1.0"

"""DataFrame -> DataFrame operators: cleaning, exact distributed ordering,
RFM, churn features, sampling, metrics, segmentation, churn models, the
customer mart and dashboard reports."""

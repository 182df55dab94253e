"""DataFrame-to-DataFrame operators: cleaning, features, KPIs, measures,
data quality, rep scoring, segmentation and forecasting."""

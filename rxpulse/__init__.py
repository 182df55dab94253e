"""rxpulse: commercial sales analytics for pharmaceutical data on Apache Spark.

The library cleans raw sales, prescription, field-activity, territory,
prescriber and campaign tables; builds time-series, RFM and rep features;
computes executive, territory, rep and promotion KPIs and dashboard
measures; segments prescribers, scores reps and forecasts demand.  Every
operator is a DataFrame-to-DataFrame function, so Catalyst plans and
distributes the work.
"""

__version__ = "0.1.0"

"""Product analytics on Spark: experiments, KPI reports, alerts, cohorts, rankings and forecasts."""

__version__ = "0.1.0"

"""Models for inventory imputation and forecasting. Training and scoring both run as Spark aggregations."""

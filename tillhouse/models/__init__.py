"""Predictive models, trained with Spark MLlib on historical data and scored on a later period."""

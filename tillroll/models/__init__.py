"""Predictive models, backtested on a ledger's final days or used to forecast beyond its end."""

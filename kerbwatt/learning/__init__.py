"""Fitted models that validate or refine the forecast's assumptions."""

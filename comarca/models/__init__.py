"""Fitted models of crime and income. Rows stay on the executors; only parameters are collected."""

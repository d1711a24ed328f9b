"""Business logic as lazy DataFrames: feed definitions, gold data products and reports."""

"""Metering input audits and usage reports.

Each report is a DataFrame transformation, followed by the query that applies it to the warehouse.
"""

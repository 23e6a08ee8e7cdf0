"""Logical plans of the chart models, reports and jobs, as DataFrame functions."""

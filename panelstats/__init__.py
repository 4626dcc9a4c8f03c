"""Workload analytics on clinician EHR-usage extracts, built on Spark."""

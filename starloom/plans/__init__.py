"""Builders of the consolidated tables and the star, reports, audits and the ETL job."""

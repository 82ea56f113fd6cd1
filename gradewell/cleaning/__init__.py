"""Cleaning pipeline for raw evaluations, with audits of the changes it makes."""

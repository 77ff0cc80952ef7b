"""Batch jobs for the case registry, built from the general-purpose operators."""

"""Readers and writers of the job inputs and outputs."""

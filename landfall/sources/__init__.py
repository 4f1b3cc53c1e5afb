"""Readers and writers of the job's tables: the daily export, the flat
parameter table and the stored report."""

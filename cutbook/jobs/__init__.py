"""Batch jobs that modify stored tables. Each can be safely interrupted at any point and rerun."""

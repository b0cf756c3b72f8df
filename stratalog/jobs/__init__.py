"""Batch jobs that write to a `Store`. Each can be interrupted at any point and safely rerun."""

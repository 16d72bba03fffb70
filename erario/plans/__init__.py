"""Batch jobs that connect operators to outputs. Each can be interrupted at any point and safely rerun."""
